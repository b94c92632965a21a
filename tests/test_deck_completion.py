"""Test card suggestions against per-card ridge regressions and evaluate them on holdout decks."""

import hashlib
from random import Random

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import read_csv_folder
from tests.support.tables import make_deck, make_match, read_rows, write_tables
from tests.test_models import HOLDOUT_START, card_sets
from tiltyard.models.deck_completion import fit, suggest
from tiltyard.plans.models.deck_patterns import complete_decks, deck_completion
from tiltyard.sinks.scratch import materialize

PARTIAL_DECK_SCHEMA = "decklist_url string, cards array<string>"


def check_completion(spark, data_dir, output_dir) -> float:
    """Validate the suggestions and the holdout report, and return the hit rate."""
    all_cards = card_sets(data_dir, "")
    main_cards = {
        url: cards for url, cards in card_sets(data_dir).items() if len(cards) > 1
    }
    sides = plain.explode_sides(read_rows(data_dir, "match_log"))
    train_urls = main_cards.keys() & {
        side["decklist_url"]
        for side in sides
        if (side["played_at"] or HOLDOUT_START) < HOLDOUT_START
    }
    vocabulary = set().union(*map(main_cards.get, train_urls))
    suggestions = {url: [] for url in main_cards.keys() - train_urls}
    hits = 0

    for row in sorted(deck_completion(spark, data_dir, output_dir).collect()):
        suggestions[row.decklist_url].append(row)

    for url, rows in suggestions.items():
        hidden_card = min(
            main_cards[url],
            key=lambda card: hashlib.sha256((url + card).encode()).digest(),
        )
        candidates, suggested = vocabulary - (all_cards[url] - {hidden_card}), {
            row.card for row in rows
        }
        assert suggested <= candidates and len(suggested) == min(5, len(candidates))
        assert [(row.place, row.hidden_card) for row in rows] == [
            (i + 1, hidden_card) for i in range(len(suggested))
        ]
        hits += hidden_card in suggested
    [report] = read_csv_folder(output_dir / "reports/holdout_hit_rate")
    assert (int(report["decks"]), int(report["hits"])) == (len(suggestions), hits)
    return hits / max(len(suggestions), 1)


def test_suggests_only_missing_cards_for_every_holdout_deck(spark, data_dir, tmp_path):
    check_completion(spark, data_dir, tmp_path)


def test_hit_rate_meets_threshold_on_large_dataset(spark, supplied_tables, tmp_path):
    assert check_completion(spark, str(supplied_tables / "sf0.1"), tmp_path) >= 0.4


@pytest.mark.parametrize("clue_cards", [5, 100])
def test_scores_match_ridge_regression_for_feature_and_non_feature_cards(
    spark, clue_cards
):
    rng = Random(2)
    card_names = [f"card {i:02d}" for i in range(12)]
    decks = [sorted(rng.sample(card_names, rng.randint(2, 7))) for _ in range(60)]
    card_names.sort(key=lambda name: -sum(name in cards for cards in decks))
    deck_matrix = np.array(
        [[name in cards for name in card_names] for cards in decks], float
    )
    observed = (0, 3, 8)
    expected = []
    for target in set(range(12)) - set(observed):
        feature_indices = [i for i in range(min(clue_cards, 12)) if i != target]
        regressors = deck_matrix[:, feature_indices]
        weights = np.linalg.solve(
            regressors.T @ regressors + 3 * np.eye(len(feature_indices)),
            regressors.T @ deck_matrix[:, target],
        )
        expected.append(
            (weights @ np.isin(feature_indices, observed), card_names[target])
        )

    rows = [(str(i), cards, cards) for i, cards in enumerate(decks)]
    model_df = materialize(
        fit(
            spark.createDataFrame(rows, f"{PARTIAL_DECK_SCHEMA}, main array<string>"),
            clue_cards,
            penalty=3,
        )
    )
    result_df = suggest(
        model_df,
        spark.createDataFrame(
            [("mine", [card_names[i] for i in observed])], PARTIAL_DECK_SCHEMA
        ),
        count=20,
    )

    assert [(row.score, row.card) for row in sorted(result_df.collect())] == [
        (pytest.approx(score, abs=1e-8), name)
        for score, name in sorted(expected, reverse=True)
    ]


def test_completes_user_decks_from_saved_model(spark, tmp_path):
    equipment = make_deck("", ["helm"], "Hero/Equipment")["cards"]
    decks = [make_deck(f"d{i}", "abcs" if i % 3 else "xyzs") for i in range(30)]
    decks = [row | {"cards": row["cards"] + equipment} for row in decks]
    match_log = [make_match(i, p1_deck=f"d{i}") for i in range(30)]
    data_dir = write_tables(tmp_path, match_log=match_log, deck_lists=decks)
    output_dir = tmp_path / "out"

    user_suggestions = deck_completion(
        spark, data_dir, output_dir, own_cards=["x", "y", "s"]
    ).collect()
    assert [row.card for row in user_suggestions] == ["z", "a", "b", "c"]

    rows = [
        ("begun", ["a", "a", "s", None]),
        ("strange", ["never seen"]),
        ("unread", None),
        ("full", list("abcsxyz")),
    ]
    suggestions = complete_decks(
        spark,
        str(output_dir),
        spark.createDataFrame(rows, PARTIAL_DECK_SCHEMA),
        count=2,
    ).collect()
    assert "".join(row.card for row in sorted(suggestions)) == "bc" + "sa" + "sa"
