"""Test the archive queries against their reference SQL and verify their output files."""

from collections import defaultdict

import pytest

from tests.support import plain
from tests.support.compare import (
    stringify_rows,
    assert_same_rows,
    read_csv_folder,
    collect_rows,
    run_sql,
)
from tests.support.tables import make_deck, make_match, read_rows, write_tables
from tiltyard.cli import discover_jobs
from tiltyard.plans.archive import decks, heroes, players, results, sql, tournaments

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if hasattr(sql, name.upper())
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, data_dir),
        run_sql(data_dir, getattr(sql, name.upper())),
    )


def test_approx_unique_players_is_within_tolerance(spark, data_dir, tmp_path):
    players_by_key = defaultdict(set)
    for side in plain.explode_sides(read_rows(data_dir, "match_log")):
        if side["player"] != "None":
            played_at = side["played_at"]
            for period in (
                "all",
                (
                    f"{played_at.year}-Q{(played_at.month + 2) // 3}"
                    if played_at
                    else "undated"
                ),
            ):
                players_by_key[side["hero"], period].add(side["player"])

    estimates = {
        (hero, period): count
        for hero, period, count in heroes.approx_unique_players(
            spark, data_dir, tmp_path
        ).collect()
    }

    assert estimates.keys() == players_by_key.keys()
    errors = [
        (abs(estimates[key] - len(names)), len(names))
        for key, names in players_by_key.items()
    ]
    assert all(error <= max(2, 0.1 * exact_count) for error, exact_count in errors)
    assert sum(error / exact_count for error, exact_count in errors) <= 0.03 * len(
        errors
    )
    sketches = spark.read.parquet(str(tmp_path / "player_sketches")).collect()
    assert all(row.period != "all" and len(row.sketch) < 17_000 for row in sketches)


def test_win_rate_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    records = plain.decided_records(read_rows(data_dir, "match_log"), "hero player")
    eligible = [
        row for row in records if row["player"] != "None" and row["total_matches"] >= 5
    ]
    rates = {
        key["hero"]: [row["win_rate"] for row in rows]
        for key, rows in plain.group_by(eligible, "hero")
    }

    quantiles = heroes.approx_win_rate_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in quantiles) == [
        (hero, p) for hero in sorted(rates) for p in (10, 25, 50, 75, 90)
    ]
    for hero, percentile, player_count, rate in quantiles:
        assert player_count == len(rates[hero]) and rate in rates[hero]
        assert (
            100 * sum(other < rate for other in rates[hero])
            <= (percentile + 1) * player_count
        )
        assert (
            100 * sum(other <= rate for other in rates[hero])
            >= (percentile - 1) * player_count
        )


def test_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    groups = [
        ["Zoë Ash", "zoe ash", "Zoe\u0308  Ash", "ZOE-ASH"],
        ["O'Neil", "ONeil"],
        ["ガイ", "カ\u3099 イ"],
    ]
    unrelated = ["Zoe Ashe", "None", "none", "", "😀", "?", "P1", "P2", "カイ"]
    unrelated += ["राम", "रमा", "रीमा", "रोमा", "มานี", "มานู", "ม้านี"]
    names = [*groups[0], *groups[1], *groups[2], *unrelated, "Zoë Ash", "ガイ"]
    data_dir = write_tables(
        tmp_path,
        match_log=[make_match(i, name, "None") for i, name in enumerate(names)],
    )
    expected = [
        {
            "player": name,
            "sides": names.count(name),
            "usual_name": group[0],
            "variants": len(group),
        }
        for group in groups
        for name in group
    ]
    assert_same_rows(players.player_name_variants(spark, data_dir), expected)


def test_match_results_round_trip_through_csv(spark, awkward, tmp_path):
    result_rows = stringify_rows(
        collect_rows(results.match_results(spark, awkward, tmp_path).drop("match_id"))
    )
    player_headers = [
        f"Player {seat} {field}"
        for seat in (1, 2)
        for field in ("Name", "Hero", "Decklist")
    ]
    headers = ["Tournament", "Round", *player_headers, "Winner", "Winning Hero"]
    assert_same_rows(
        read_csv_folder(tmp_path / "match_results"),
        [dict(zip(headers, row.values())) for row in result_rows],
    )


def test_read_player_history_uses_partition_pruning(spark, awkward, tmp_path):
    details = collect_rows(results.player_details(spark, awkward, tmp_path, folders=5))
    for player in ("Ann", "", "x" * 320, "never seen"):
        history_df = results.read_player_history(spark, str(tmp_path), player)
        assert_same_rows(
            history_df, [row for row in details if row["player"] == player]
        )
    assert (
        "PartitionFilters: [isnotnull(folder"
        in history_df._jdf.queryExecution().executedPlan().toString()
    )


def test_pivoted_matrix_disambiguates_heroes_differing_only_in_case(
    spark, awkward, tmp_path
):
    cells = collect_rows(heroes.matchup_matrix(spark, awkward, tmp_path, min_matches=8))
    csv_rows = {
        row["hero"]: row for row in read_csv_folder(tmp_path / "matchup_matrix")
    }
    aliases = {"": "(no hero)", "unit 7/b": "unit 7/b (2)", "hero": "hero (2)"}

    assert (
        any(cell["win_rate"] is None for cell in cells)
        and len(cells) == len(csv_rows) ** 2
    )
    for cell in stringify_rows(cells):
        assert (
            csv_rows[cell["hero"]][
                aliases.get(cell["opponent_hero"], cell["opponent_hero"])
            ]
            == cell["win_rate"]
        )


@pytest.mark.parametrize("min_matches", [0, 21])
def test_matchup_matrix_rejects_out_of_range_min_matches(spark, awkward, min_matches):
    with pytest.raises(ValueError, match="between 1 and 20"):
        heroes.matchup_matrix(spark, awkward, min_matches=min_matches)


def test_byes_can_be_excluded(spark, awkward):
    non_byes = [
        row
        for row in read_rows(awkward, "match_log")
        if "None" not in (row["p1_name"], row["p2_name"])
    ]
    assert_same_rows(
        heroes.hero_stats(spark, awkward, exclude_byes=True).drop("rank"),
        plain.decided_records(non_byes, "hero"),
    )


def test_catalogue_is_exported(spark, awkward, tmp_path):
    catalogue_df = decks.decklist_catalogue(spark, awkward, tmp_path).withColumnRenamed(
        "player", "player_name"
    )
    assert_same_rows(
        read_csv_folder(tmp_path / "decklists"),
        stringify_rows(collect_rows(catalogue_df)),
    )


def test_decklist_filter_defaults_to_all_published_decks(spark, awkward):
    published = run_sql(
        awkward,
        f"SELECT player, hero, tournament FROM ({sql.DECKLIST_CATALOGUE}) WHERE decklist_url <> ''",
    )
    assert_same_rows(decks.decklist_filter(spark, awkward), published)
    cup_rows = [row for row in published if row["tournament"] == "Cup"]
    assert_same_rows(
        decks.decklist_filter(spark, awkward, tournaments=["Cup"]), cup_rows
    )
    assert decks.decklist_filter(spark, awkward, heroes=[]).isEmpty()


def tournament(tournament_id: int, *rounds: str) -> list[dict]:
    """Build match rows from one string per round. "ABA" means A played B and A won; "AB" has no winner."""
    match_specs = [
        (round_num, spec)
        for round_num, round_spec in enumerate(rounds, 1)
        for spec in round_spec.split()
    ]
    return [
        make_match(
            100 * tournament_id + i,
            spec[0],
            spec[1],
            spec[2:] or None,
            tournament_id=tournament_id,
            round_num=round_num,
        )
        for i, (round_num, spec) in enumerate(match_specs)
    ]


def test_bracket_excludes_rounds_whose_winners_differ_from_next_round_players(
    spark, tmp_path
):
    match_log = [
        *tournament(1, "ABA CDC EFE GHG", "ACC EGE", "CE"),
        *tournament(2, "ABA CDC EFE GHH", "ACC EGE", "CEE"),
        *tournament(3, "AB CDC", "ACA"),
        *tournament(4, "ABA CDC", "", "ACA"),
        *tournament(5, "ABA ACA", "AAA"),
        *tournament(6, "ABA"),
    ]
    data_dir = write_tables(tmp_path, match_log=match_log * 2)
    result_df = tournaments.knockout_brackets(spark, data_dir)

    assert sorted(
        map(
            tuple,
            result_df.select("match_id", "stage", "winner", "next_match_id").collect(),
        )
    ) == [
        *[
            (100, 8, "A", 104),
            (101, 8, "C", 104),
            (102, 8, "E", 105),
            (103, 8, "G", 105),
        ],
        *[(104, 4, "C", 106), (105, 4, "E", 106), (106, 2, None, None)],
        *[(204, 4, "C", 206), (205, 4, "E", 206), (206, 2, "E", None)],
        *[(500, 4, "A", 502), (501, 4, "A", 502), (502, 2, "A", None)],
    ]
    assert_same_rows(result_df, run_sql(data_dir, sql.KNOCKOUT_BRACKETS))


def test_top_cut_probabilities_handle_byes_dropouts_and_missing_rounds_per_format(
    spark, tmp_path
):
    match_log = [
        *tournament(1, "ABA CDC", "ACA BE DDD", "AEA CBC", "ACC"),
        make_match(150, "E", "None", "E", tournament_id=1),
        *tournament(2, "", "ABB EFE", "ABA CDC", "ACA"),
        *tournament(3, "ABA CDD", "ABA CDC", "ACA"),
        *tournament(4, "ABA CDC", "ACA BDB"),
    ]
    data_dir = write_tables(tmp_path, match_log=match_log * 2)
    result_df = tournaments.cut_chances(spark, data_dir)

    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, 4, 1, 0, 2, 2, 1), (1, 4, 1, 1, 2, 2, 1)],
        *[(2, 4, 1, 0, 2, 1, 1 / 2), (2, 4, 1, 1, 3, 3, 1)],
        *[(2, 4, 2, 0, 3, 2, 2 / 3), (2, 4, 2, 1, 5, 3, 3 / 5), (2, 4, 2, 2, 1, 1, 1)],
    ]
    assert_same_rows(result_df, run_sql(data_dir, sql.CUT_CHANCES))


def test_scouted_deck_is_selected_after_filtering_and_can_be_read_back(spark, tmp_path):
    match_log = [
        make_match(1, p1_deck="old"),
        make_match(2, p1_deck="new", p2_deck="lost", tournament="Cup 2031"),
    ]
    data_dir = write_tables(
        tmp_path,
        match_log=match_log,
        deck_lists=[make_deck("old", "x"), make_deck("new", "yy")],
    )
    decks.deck_scouting_job(spark, data_dir, tmp_path / "out", season="2031")

    def read_deck_rows(player: str) -> list[tuple]:
        deck_df = decks.read_scouted_deck(spark, str(tmp_path / "out"), player)
        return sorted(
            map(
                tuple,
                deck_df.select("decklist_url", "pos", "card", "card_share").collect(),
            )
        )

    assert read_deck_rows("Ann") == [("new", 1, "y", 1.0), ("new", 2, "y", 1.0)]
    assert read_deck_rows("Bob") == [("lost", 0, None, None)]
