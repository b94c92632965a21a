"""Test the models against brute-force reference implementations, invariants or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import (
    assert_same_rows,
    read_csv_folder,
    read_json_folder,
    collect_rows,
)
from tests.support.tables import (
    START_TIME,
    make_deck,
    make_match,
    read_rows,
    write_tables,
)
from tiltyard.models import deck_similarity
from tiltyard.models.components import connected_components
from tiltyard.operators.cards import main_decks
from tiltyard.plans.models import deck_patterns, player_ratings
from tiltyard.sources.tables import read_table

HOLDOUT_START = datetime(2025, 1, 1, tzinfo=UTC)


def rated_wins(data_dir: str) -> list[dict]:
    """Return the winning side of every rated match."""
    unique_matches = {
        row["match_id"]: row for row in read_rows(data_dir, "match_log")
    }.values()
    return [
        side
        for side in plain.explode_sides(unique_matches)
        if side["win"] and len({side["player"], side["opponent"], "None"}) == 3
    ]


def card_sets(data_dir: str, section_prefix: str = "Pitch") -> dict[str, frozenset]:
    decks = {
        row["decklist_url"]: frozenset(
            entry["card"]
            for entry in filter(None, row["cards"] or [])
            if entry["card"] and (entry["section"] or "").startswith(section_prefix)
        )
        for row in read_rows(data_dir, "deck_lists")
    }
    return {url: cards for url, cards in sorted(decks.items()) if cards}


def multi_hot_encode(decks: list[frozenset]) -> np.ndarray:
    cards = sorted(frozenset().union(*decks))
    return np.array([[card in deck for card in cards] for deck in decks], np.float32)


def overlapping_pairs(decks: dict[str, frozenset]):
    """Yield each deck pair in which the first deck shares at least half its cards, with the shared card count."""
    urls = list(decks)
    vectors = multi_hot_encode(list(decks.values()))
    for i, url in enumerate(urls):
        shared = vectors[i + 1 :] @ vectors[i]
        yield from (
            (url, urls[i + 1 + offset], int(shared[offset]))
            for offset in np.flatnonzero(2 * shared >= len(decks[url]))
        )


def similar_pairs(decks: dict[str, frozenset]) -> set[tuple]:
    scored_pairs = [
        (a, b, shared, shared / len(decks[a] | decks[b]))
        for a, b, shared in overlapping_pairs(decks)
    ]
    return {pair for pair in scored_pairs if pair[3] >= 0.8}


def reference_connected_components(nodes, edges) -> set[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    neighbours = defaultdict(set)
    unvisited = set(nodes)
    labelled = set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        min_node = min(component)
        labelled |= {(node, min_node, len(component)) for node in component}
    return labelled


def fit_bradley_terry(matches: list[tuple[tuple, tuple]]) -> dict:
    """Fit an L2-regularised Bradley-Terry model using damped Newton steps with conjugate gradients."""
    index = {
        name: i
        for i, name in enumerate(
            {name for match in matches for side in match for name in side}
        )
    }
    if not index:
        return {}
    winners, losers = (
        np.array([[index[name] for name in match[side]] for match in matches])
        for side in (0, 1)
    )

    def compute_margins(weights):
        return weights[winners].sum(axis=1) - weights[losers].sum(axis=1)

    def scatter_add(values):
        repeated = np.repeat(values, winners.shape[1])
        return np.bincount(winners.ravel(), repeated, len(index)) - np.bincount(
            losers.ravel(), repeated, len(index)
        )

    weights = np.zeros(len(index))
    while True:
        upset_probs = 1 / (1 + np.exp(compute_margins(weights)))
        direction = residual = scatter_add(upset_probs) - weights
        if np.linalg.norm(residual) < 1e-6:
            return dict(zip(index, weights))
        step = np.zeros(len(index))
        while (sq_norm := residual @ residual) > 1e-14:
            hessian_product = direction + scatter_add(
                upset_probs * (1 - upset_probs) * compute_margins(direction)
            )
            step = step + sq_norm / (direction @ hessian_product) * direction
            residual = (
                residual - sq_norm / (direction @ hessian_product) * hessian_product
            )
            direction = residual + residual @ residual / sq_norm * direction
        weights += step / max(1, abs(step).max())


def check_player_strength(spark, data_dir):
    wins = rated_wins(data_dir)
    weights = fit_bradley_terry(
        [((side["player"],), (side["opponent"],)) for side in wins]
    )
    actual = player_ratings.player_strength(spark, data_dir).collect()
    assert {row.player: row.match_count for row in actual} == Counter(
        side[role] for side in wins for role in ("player", "opponent")
    )
    assert all(
        row.strength == pytest.approx(math.exp(weights[row.player]), rel=0.01)
        for row in actual
    )


def test_player_strength(spark, data_dir):
    check_player_strength(spark, data_dir)


def test_player_strength_with_undefeated_hub_and_many_rematches(spark, tmp_path):
    pairs = (
        [("Hub", f"P{i}") for i in range(600)]
        + [("A", "B"), ("B", "A")] * 1500
        + [("A", f"P{i}") for i in range(9)]
    )
    check_player_strength(
        spark,
        write_tables(
            tmp_path,
            match_log=[
                make_match(match_id, *pair, pair[0])
                for match_id, pair in enumerate(pairs)
            ],
        ),
    )


def test_player_rating_history(spark, data_dir):
    q = math.log(10) / 400
    state = {}
    expected = []
    games_by_month = defaultdict(lambda: defaultdict(list))
    for side in rated_wins(data_dir):
        if side["played_at"]:
            games = games_by_month[side["played_at"].date().replace(day=1)]
            games[side["player"]].append((side["opponent"], 1))
            games[side["opponent"]].append((side["player"], 0))
    for month, games in sorted(games_by_month.items()):
        period, priors = month.year * 12 + month.month, {}
        for player in games:
            rating, deviation, last_period = state.get(player, (1500, 350, period))
            priors[player] = rating, min(
                350, math.sqrt(deviation**2 + 900 * (period - last_period))
            )
        for player, results in games.items():
            (rating, deviation), gain, information = priors[player], 0, 0
            for opponent, score in results:
                g = (1 + 3 * q**2 * priors[opponent][1] ** 2 / math.pi**2) ** -0.5
                win_prob = 1 / (1 + 10 ** (-g * (rating - priors[opponent][0]) / 400))
                gain = gain + g * (score - win_prob)
                information = information + q**2 * g**2 * win_prob * (1 - win_prob)
            variance = 1 / (deviation**-2 + information)
            state[player] = rating + q * variance * gain, math.sqrt(variance), period
            values = dict(zip(("rating", "deviation"), state[player]))
            expected.append(
                {"player": player, "month": month, "match_count": len(results)} | values
            )
    assert_same_rows(player_ratings.player_rating_history(spark, data_dir), expected)


def test_player_win_graph_rank(spark, data_dir):
    wins = rated_wins(data_dir)
    index = {
        name: i
        for i, name in enumerate(
            {side[role] for side in wins for role in ("player", "opponent")}
        )
    }
    winners, losers = (
        np.array([index[side[role]] for side in wins], int)
        for role in ("player", "opponent")
    )
    num_players = max(len(index), 1)
    losses, scores = np.bincount(losers, minlength=num_players), np.full(
        num_players, 1 / num_players
    )
    for _ in range(200):
        contributions = (
            np.bincount(winners, scores[losers] / losses[losers], num_players)
            + scores[losses == 0].sum() / num_players
        )
        scores = 0.15 / num_players + 0.85 * contributions

    actual = player_ratings.player_win_graph_rank(spark, data_dir).collect()

    assert {row.player: row.wins for row in actual} == dict(
        zip(index, np.bincount(winners, minlength=num_players))
    )
    assert all(
        row.score == pytest.approx(scores[index[row.player]], rel=0.01)
        for row in actual
    )
    assert sum(row.score for row in actual) == pytest.approx(1 if actual else 0)


def test_player_communities(spark, data_dir):
    sides = [
        side
        for side in plain.explode_sides(read_rows(data_dir, "match_log"))
        if side["player"] != "None"
    ]
    edges = [
        (side["player"], side["opponent"])
        for side in sides
        if side["opponent"] != "None"
    ]
    expected = reference_connected_components([side["player"] for side in sides], edges)
    assert sorted(
        map(tuple, player_ratings.player_communities(spark, data_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("edges_in_memory", [60, 1_000_000])
def test_connected_components_with_long_chains_and_hub_across_partitions(
    spark, settings, edges_in_memory
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(600) if n != 400]
    edges += [("z-hub", f"leaf{n}") for n in range(300)] + [
        ("alone", "alone"),
        ("😀", "Ａ"),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_in_memory
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        reference_connected_components({node for edge in edges for node in edge}, edges)
    )


def check_outcome_model(spark, data_dir, tmp_path) -> float:
    """Check that every holdout match is scored and reported, and return the log loss."""
    dated_wins = [side for side in rated_wins(data_dir) if side["played_at"]]
    holdout_labels = {
        side["match_id"]: side["side"] == 1
        for side in dated_wins
        if side["played_at"] >= HOLDOUT_START
    }

    predictions = player_ratings.match_outcome_model(
        spark, data_dir, tmp_path
    ).collect()

    assert sorted(row[:2] for row in predictions) == sorted(holdout_labels.items())
    assert all(0 < row.p1_win_probability < 1 for row in predictions)
    log_loss = sum(
        -math.log(win_prob if won else 1 - win_prob) / len(predictions)
        for _, won, win_prob in predictions
    )
    assert float(
        read_csv_folder(tmp_path / "reports/holdout_loss")[0]["log_loss"] or 0
    ) == pytest.approx(log_loss)
    return log_loss


def test_outcome_model_scores_every_holdout_match(spark, data_dir, tmp_path):
    check_outcome_model(spark, data_dir, tmp_path)


def test_outcome_model_log_loss_on_large_dataset(spark, supplied_tables, tmp_path):
    assert (
        0
        < check_outcome_model(spark, str(supplied_tables / "sf0.1"), tmp_path)
        <= 0.675
    )


def test_outcome_model_does_not_leak_holdout_data(spark, tmp_path):
    history = [make_match(i, "Ann", "Bob", "Ann") for i in range(30)] + [
        make_match(30, winner="Bob", played_at=None)
    ]
    upsets = [
        make_match(i, "Ann", "Bob", "Bob", played_at=HOLDOUT_START)
        for i in range(100, 300)
    ]
    cold_start_match = make_match(
        99, "New", "Newer", "New", ("Elm", "Fir"), played_at=HOLDOUT_START
    )
    data_dir = write_tables(tmp_path, match_log=[*history, *upsets, cold_start_match])
    win_probs = {
        row.match_id: row.p1_win_probability
        for row in player_ratings.match_outcome_model(spark, data_dir).collect()
    }
    assert win_probs.pop(99) == 0.5 and min(win_probs.values()) > 0.8


def check_recommendations(spark, data_dir, output_dir) -> tuple[int, int, int]:
    """Check the recommendations and their report, and return the counts of evaluated players, hits and baseline hits."""
    train_heroes = defaultdict(set)
    holdout_heroes = defaultdict(set)
    for side in plain.explode_sides(read_rows(data_dir, "match_log")):
        if side["played_at"] and side["hero"] and side["player"] != "None":
            (train_heroes if side["played_at"] < HOLDOUT_START else holdout_heroes)[
                side["player"]
            ].add(side["hero"])
    player_counts = Counter(hero for heroes in train_heroes.values() for hero in heroes)
    by_popularity = sorted(player_counts, key=lambda hero: (-player_counts[hero], hero))

    recommendations = defaultdict(list)
    for player, rank, hero in sorted(
        player_ratings.hero_recommendations(spark, data_dir, output_dir).collect()
    ):
        assert (
            rank == len(recommendations[player]) + 1
            and player in train_heroes
            and hero
            in player_counts.keys()
            - train_heroes[player]
            - set(recommendations[player])
        )
        recommendations[player].append(hero)

    assert all(
        len(recommendations[player]) == min(3, len(player_counts) - len(heroes))
        for player, heroes in train_heroes.items()
    )
    new_heroes = {
        player: holdout_heroes[player] - heroes
        for player, heroes in train_heroes.items()
        if holdout_heroes[player] - heroes
    }
    hits = sum(
        bool(heroes & set(recommendations[player]))
        for player, heroes in new_heroes.items()
    )
    baseline_hits = sum(
        bool(
            heroes
            & set(
                [hero for hero in by_popularity if hero not in train_heroes[player]][:3]
            )
        )
        for player, heroes in new_heroes.items()
    )
    reported_hits = Counter(
        {
            row["method"]: int(row["hits"])
            for row in read_csv_folder(output_dir / "reports/hit_rates")
        }
    )
    assert reported_hits == Counter(affinity=hits, popularity=baseline_hits)
    return len(new_heroes), hits, baseline_hits


def test_hero_recommendations(spark, data_dir, tmp_path):
    check_recommendations(spark, data_dir, tmp_path)


def test_recommendations_beat_popularity_baseline_on_large_dataset(
    spark, supplied_tables, tmp_path
):
    _, hits, baseline_hits = check_recommendations(
        spark, str(supplied_tables / "sf0.1"), tmp_path
    )
    assert hits > baseline_hits


def test_recommendations_capture_preferences_missed_by_popularity_baseline(
    spark, tmp_path
):
    rng, match_log = Random(1), []
    for player in range(200):
        heroes = rng.sample([f"school {player % 5} hero {i}" for i in range(4)], 3)
        for hero, played_at in zip(heroes, (START_TIME, START_TIME, HOLDOUT_START)):
            match_log.append(
                make_match(
                    len(match_log),
                    f"P{player}",
                    "None",
                    None,
                    (hero, ""),
                    played_at=played_at,
                )
            )
    num_evaluated, hits, baseline_hits = check_recommendations(
        spark, write_tables(tmp_path, match_log=match_log), tmp_path / "out"
    )
    assert hits == num_evaluated == 200 and baseline_hits < 60


def test_frequent_card_sets(spark, data_dir):
    decks = card_sets(data_dir)
    urls_by_card = defaultdict(set)
    for url, cards in decks.items():
        for card in cards:
            urls_by_card[card].add(url)
    min_support_count, itemsets, expected = (
        max(5, len(decks) / 50),
        {(): set(decks)},
        [],
    )
    frequent_cards = [
        card for card in urls_by_card if len(urls_by_card[card]) >= min_support_count
    ]
    for _ in range(4):
        candidates = (
            ((*cards, card), urls & urls_by_card[card])
            for cards, urls in itemsets.items()
            for card in frequent_cards
            if (card,) > cards[-1:]
        )
        itemsets = {
            cards: urls for cards, urls in candidates if len(urls) >= min_support_count
        }
        expected += [
            {
                "cards": list(cards),
                "decks": len(urls),
                "support": len(urls) / len(decks),
            }
            for cards, urls in itemsets.items()
        ]
    assert_same_rows(
        deck_patterns.frequent_card_sets(spark, data_dir),
        [row for row in expected if len(row["cards"]) > 1],
    )


def check_similar_pairs(actual: list, decks: dict[str, frozenset]) -> None:
    expected = similar_pairs(decks)
    missed = expected - set(map(tuple, actual))
    assert len(actual) == len(expected) - len(missed), "a pair is wrong or repeated"
    assert len(missed) <= math.ceil(0.01 * len(expected)) and all(
        pair[3] < 1 for pair in missed
    )


def test_similar_decks(spark, data_dir):
    check_similar_pairs(
        deck_patterns.similar_decks(spark, data_dir).collect(), card_sets(data_dir)
    )


def test_similar_decks_with_skewed_buckets_and_many_duplicates(spark, tmp_path):
    rng = Random(2)
    variants = [
        make_deck(
            f"variant/{n}",
            [*range(18), *rng.sample(range(100, 118), rng.randint(4, 7))],
        )
        for n in range(120)
    ]
    duplicates = [variants[n % 2] | {"decklist_url": f"copy/{n}"} for n in range(60)]
    data_dir = write_tables(tmp_path, deck_lists=variants + duplicates)
    actual_df = deck_similarity.similar_pairs(
        main_decks(read_table(spark, data_dir, "deck_lists")), 0.8, crowded=3
    )
    check_similar_pairs(actual_df.collect(), card_sets(data_dir))


def test_deck_families(spark, data_dir):
    decks = card_sets(data_dir)
    edges = [
        (a, b)
        for a, b, shared in overlapping_pairs(decks)
        if max(len(decks[a]), len(decks[b])) <= shared + 1
    ]
    assert sorted(
        map(tuple, deck_patterns.deck_families(spark, data_dir).collect())
    ) == sorted(reference_connected_components(decks, edges))


def check_deck_archetypes(spark, data_dir, tmp_path):
    decks = card_sets(data_dir, section_prefix="")
    hero_deck_pairs = {
        (side["hero"], side["decklist_url"])
        for side in plain.explode_sides(read_rows(data_dir, "match_log"))
    }
    expected = [
        (hero, url, len(decks[url]))
        for hero, url in hero_deck_pairs
        if hero and url in decks
    ]

    actual = [
        row | {"cards": decks[row["decklist_url"]]}
        for row in collect_rows(
            deck_patterns.deck_archetypes(spark, data_dir, tmp_path)
        )
    ]

    def compute_inertia(group_key: str) -> float:
        clusters = [
            multi_hot_encode([row["cards"] for row in rows])
            for _, rows in plain.group_by(actual, group_key)
        ]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert sorted(
        (row["hero"], row["decklist_url"], row["card_count"]) for row in actual
    ) == sorted(expected)
    assert {row["archetype"] for row in actual} <= {0, 1, 2}
    assert len(plain.group_by(actual, "hero cards")) == len(
        plain.group_by(actual, "hero cards archetype")
    )
    assert compute_inertia("hero archetype") <= 0.85 * compute_inertia("hero")
    summaries = read_json_folder(tmp_path / "archetypes")
    assert {
        (row["hero"], row["archetype"]): row["decks"] for row in summaries
    } == Counter((row["hero"], row["archetype"]) for row in actual)
    assert all(row["typical_cards"] for row in summaries)


def test_deck_archetypes(spark, data_dir, tmp_path):
    check_deck_archetypes(spark, data_dir, tmp_path)


def test_deck_archetypes_on_large_dataset(spark, supplied_tables, tmp_path):
    check_deck_archetypes(spark, str(supplied_tables / "sf0.1"), tmp_path)


def check_hero_from_deck(spark, data_dir, output_dir) -> tuple[int, float]:
    """Check the predictions and their report, and return the number of training decks and the accuracy."""
    decks = card_sets(data_dir)
    train_heroes = defaultdict(set)
    all_heroes = defaultdict(set)
    for side in plain.explode_sides(read_rows(data_dir, "match_log")):
        if side["hero"]:
            all_heroes[side["decklist_url"]].add(side["hero"])
            if side["played_at"] and side["played_at"] < HOLDOUT_START:
                train_heroes[side["decklist_url"]].add(side["hero"])
    train_labels = {
        url: min(train_heroes[url]) for url in decks if len(train_heroes[url]) == 1
    }

    predictions = deck_patterns.hero_from_deck(spark, data_dir, output_dir).collect()

    assert sorted(row[:2] for row in predictions) == [
        (url, len(cards))
        for url, cards in decks.items()
        if train_labels and url not in train_labels
    ]
    assert {row.predicted_hero for row in predictions} <= set(train_labels.values())
    is_correct = [
        all_heroes[url] == {hero}
        for url, _, hero in predictions
        if len(all_heroes[url]) == 1
    ]
    accuracy = sum(is_correct) / max(len(is_correct), 1)
    assert float(
        read_csv_folder(output_dir / "reports/holdout_accuracy")[0]["accuracy"] or 0
    ) == pytest.approx(accuracy)
    return len(train_labels), accuracy


def test_hero_from_deck(spark, data_dir, tmp_path):
    check_hero_from_deck(spark, data_dir, tmp_path)


def test_hero_from_deck_accuracy_on_large_dataset(spark, supplied_tables, tmp_path):
    _, accuracy = check_hero_from_deck(spark, str(supplied_tables / "sf0.1"), tmp_path)
    assert accuracy >= 0.85


@pytest.mark.parametrize("heroes", [1, 4])
def test_hero_from_deck_classifies_heroes_with_distinctive_cards(
    spark, tmp_path, heroes
):
    rng = Random(3)
    decks = [
        make_deck(
            f"d{n}",
            ["staple", *rng.sample(range(n % heroes * 8, n % heroes * 8 + 10), 6)],
        )
        for n in range(80)
    ]
    match_log = [
        make_match(
            n,
            heroes=(f"H{n % heroes}", ""),
            p1_deck=f"d{n}",
            played_at=START_TIME + timedelta(days=n),
        )
        for n in range(80)
    ]
    assert check_hero_from_deck(
        spark,
        write_tables(tmp_path, match_log=match_log, deck_lists=decks),
        tmp_path / "out",
    ) == (58, 1.0)
