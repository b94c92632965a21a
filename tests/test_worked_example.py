"""Tests for every archive and streaming query against hand-computed schemas and rows for five synthetic matches.

The Cup has a duplicate match record, a bye and a mirror match in the final. The Open, five months later, has a
draw and a match between two players with the same name.
"""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.support.compare import collect_rows
from tests.support.tables import START_TIME, make_deck, make_match, write_tables
from tiltyard.cli import discover_jobs
from tiltyard.plans.archive import sql as archive_sql
from tiltyard.streaming import sql as streaming_sql

LATER = datetime(2025, 4, 7, tzinfo=UTC)
NOVEMBER = date(2024, 11, 1)
APRIL = date(2025, 4, 1)
OPEN_TOURNAMENT = {"tournament_id": 2, "tournament": "Open", "played_at": LATER}
MATCH_LOG = [
    *[make_match(1, "Ann", "Bob", "Ann", ("Ash", "Birch"), p1_deck="a1", p2_deck="b")]
    * 2,
    make_match(2, "Cy", "None", "Cy", ("Ash", "")),
    make_match(
        3, "Ann", "Cy", "Cy", ("Ash", "Ash"), p1_deck="a1", p2_deck="a2", round_num=2
    ),
    make_match(
        4,
        "Ann",
        "Bob",
        None,
        ("Ash", "Birch"),
        p1_deck="a2",
        p2_deck="b",
        **OPEN_TOURNAMENT,
    ),
    make_match(5, "Cy", "Cy", "Cy", ("Birch", "Ash"), round_num=3, **OPEN_TOURNAMENT),
]
RESCRAPES = [
    MATCH_LOG[4]
    | {"rescrape_id": 1, "winner": "Bob", "scraped_at": START_TIME + timedelta(days=1)},
    MATCH_LOG[0]
    | {"rescrape_id": 2, "winner": "Bob", "scraped_at": START_TIME - timedelta(days=1)},
    make_match(6, rescrape_id=3),
]

RECORD_SCHEMA = "wins long, losses long, total_matches long, win_rate double"
PLAYER_SCORE_SCHEMA = "player string, wins long, losses long, win_rate double"
HERO_PAIR_SCHEMA = "hero string, opponent_hero string"
SEATS_SCHEMA = "p1_name string, p1_hero string, p1_deck string, p2_name string, p2_hero string, p2_deck string, winner string"
ENTRY_SCHEMA = "player string, hero string, decklist_url string, tournament string"
MATCH_SCHEMA = (
    f"match_id long, tournament_id long, tournament string, round_num int, row_idx int, {SEATS_SCHEMA}, "
    "played_at timestamp, scraped_at timestamp"
)
BYE_AND_MIRROR_ROWS = [
    ("Ash", "", 1, 0, 1, 100),
    ("", "Ash", 0, 1, 1, 0),
    ("Ash", "Ash", 1, 1, 2, 50),
]


def whole(row: dict) -> tuple:
    return tuple(row[column_ddl.split()[0]] for column_ddl in MATCH_SCHEMA.split(", "))


JOB_OPTIONS = {
    "matchup_matrix": {"min_matches": 3},
    "hero_top_cut_conversion": {"cut": 2},
    "decklist_filter": {"heroes": ["Ash"], "season": "up"},
    "first_decklist": {"tournaments": ["Open"]},
}
EXPECTED = {
    "match_results": (
        f"match_id long, tournament string, round string, {SEATS_SCHEMA}, winning_hero string",
        *[(1, "Cup", "Round 1", "Ann", "Ash", "a1", "Bob", "Birch", "b", "Ann", "Ash")]
        * 2,
        (2, "Cup", "Round 1", "Cy", "Ash", None, "None", "", None, "Cy", "Ash"),
        (3, "Cup", "Round 2", "Ann", "Ash", "a1", "Cy", "Ash", "a2", "Cy", "Ash"),
        (4, "Open", "Round 1", "Ann", "Ash", "a2", "Bob", "Birch", "b", None, None),
        (5, "Open", "Round 3", "Cy", "Birch", None, "Cy", "Ash", None, "Cy", "Birch"),
    ),
    "player_details": (
        "match_id long, side int, tournament string, round string, player string, hero string, opponent string, "
        "opponent_hero string, result string",
        *[(1, 1, "Cup", "Round 1", "Ann", "Ash", "Bob", "Birch", "Win")] * 2,
        *[(1, 2, "Cup", "Round 1", "Bob", "Birch", "Ann", "Ash", "Loss")] * 2,
        (2, 1, "Cup", "Round 1", "Cy", "Ash", "None", "", "Win"),
        (2, 2, "Cup", "Round 1", "None", "", "Cy", "Ash", "Loss"),
        (3, 1, "Cup", "Round 2", "Ann", "Ash", "Cy", "Ash", "Loss"),
        (3, 2, "Cup", "Round 2", "Cy", "Ash", "Ann", "Ash", "Win"),
        (4, 1, "Open", "Round 1", "Ann", "Ash", "Bob", "Birch", "Loss"),
        (4, 2, "Open", "Round 1", "Bob", "Birch", "Ann", "Ash", "Loss"),
        (5, 1, "Open", "Round 3", "Cy", "Birch", "Cy", "Ash", "Win"),
        (5, 2, "Open", "Round 3", "Cy", "Ash", "Cy", "Birch", "Win"),
    ),
    "hero_stats": (
        f"hero string, {RECORD_SCHEMA}, rank long",
        *[
            ("Ash", 4, 2, 6, 66.67, 1),
            ("Birch", 1, 2, 3, 33.33, 2),
            ("", 0, 1, 1, 0, 3),
        ],
    ),
    "hero_matchups": (
        f"{HERO_PAIR_SCHEMA}, {RECORD_SCHEMA}",
        *[
            ("Ash", "Birch", 2, 1, 3, 66.67),
            ("Birch", "Ash", 1, 2, 3, 33.33),
            *BYE_AND_MIRROR_ROWS,
        ],
    ),
    "matchup_matrix": (
        f"{HERO_PAIR_SCHEMA}, win_rate double, label double",
        *[("Ash", "Ash", None, None), ("Ash", "Birch", 66.67, 66.7)],
        *[("Birch", "Ash", 33.33, 33.3), ("Birch", "Birch", None, None)],
    ),
    "polarized_matchups": (
        f"{HERO_PAIR_SCHEMA}, total_matches long, win_rate double, deviation double, rank long",
        *[("Ash", "", 1, 100, 50, 1), ("", "Ash", 1, 0, 50, 1)],
        *[("Ash", "Birch", 3, 66.67, 16.67, 3), ("Birch", "Ash", 3, 33.33, 16.67, 3)],
    ),
    "hero_win_rate_intervals": (
        "hero string, wins long, total_matches long, win_rate double, lower_rate double, upper_rate double",
        *[("Ash", 1, 2, 50, 9.45, 90.55), ("Birch", 1, 2, 50, 9.45, 90.55)],
    ),
    "hero_monthly_trend": (
        "month date, hero string, appearances long, wins long, losses long, share double, previous_share double",
        *[(NOVEMBER, "Ash", 5, 4, 1, 0.71, 0), (NOVEMBER, "Birch", 2, 0, 2, 0.29, 0)],
        *[(APRIL, "Ash", 2, 0, 1, 0.5, 0), (APRIL, "Birch", 2, 1, 0, 0.5, 0)],
    ),
    "hero_field_expectation": (
        "hero string, field_share double, expected_win_rate double",
        *[("Ash", 0.5, 58.33), ("Birch", 0.5, 41.67)],
    ),
    "player_stats": (
        f"{PLAYER_SCORE_SCHEMA}, heroes array<string>, heroes_used string, rank long",
        *[
            ("Cy", 3, 1, 75, ("Ash", "Birch"), "Ash, Birch", 1),
            ("Ann", 2, 1, 66.67, ("Ash",), "Ash", 2),
        ],
        *[("Bob", 0, 2, 0, ("Birch",), "Birch", 3), ("None", 0, 1, 0, ("",), "", 3)],
    ),
    "top_players": (
        f"place int, {PLAYER_SCORE_SCHEMA}, heroes_used string",
        *[(1, "Cy", 3, 1, 75, "Ash, Birch"), (2, "Ann", 2, 1, 66.67, "Ash")],
        *[(3, "Bob", 0, 2, 0, "Birch"), (4, "None", 0, 1, 0, "")],
    ),
    "player_head_to_head": (
        "player_a string, player_b string, meetings long, a_wins long, b_wins long, undecided long, "
        "last_played_at timestamp",
        *[("Ann", "Bob", 2, 1, 0, 1, LATER), ("Ann", "Cy", 1, 0, 1, 0, START_TIME)],
    ),
    "player_matchup_gaps": (
        "player string, opponent_hero string, match_count long, wins long, expected_wins double",
        *[("Ann", "Birch", 1, 1, 0.5), ("Bob", "Ash", 1, 0, 0.5)],
    ),
    "opponent_scouting": (
        "tournament_id long, player string, entered_at timestamp, hero string, previous_hero string, "
        "prior_wins long, prior_losses long",
        *[
            (1, "Ann", START_TIME, "Ash", None, 0, 0),
            (2, "Ann", LATER, "Ash", "Ash", 1, 1),
        ],
        *[
            (1, "Bob", START_TIME, "Birch", None, 0, 0),
            (2, "Bob", LATER, "Birch", "Birch", 0, 1),
        ],
        *[
            (1, "Cy", START_TIME, "Ash", None, 0, 0),
            (2, "Cy", LATER, "Birch", "Ash", 2, 0),
        ],
    ),
    "hero_switches": (
        "previous_hero string, hero string, entries long, share double",
        *[("Ash", "Ash", 1, 0.5), ("Ash", "Birch", 1, 0.5), ("Birch", "Birch", 1, 1)],
    ),
    "summary_metrics": (
        "tournaments long, match_count long, unique_players long, unique_heroes long",
        (2, 6, 4, 3),
    ),
    "player_stats_by_tournament": (
        f"tournament_id long, {PLAYER_SCORE_SCHEMA}, heroes_used string",
        *[
            (1, "Ann", 2, 1, 66.67, "Ash"),
            (1, "Bob", 0, 2, 0, "Birch"),
            (1, "Cy", 2, 0, 100, "Ash"),
        ],
        *[
            (2, "Ann", 0, 0, 0, "Ash"),
            (2, "Bob", 0, 0, 0, "Birch"),
            (2, "Cy", 1, 1, 50, "Ash, Birch"),
        ],
        (1, "None", 0, 1, 0, ""),
    ),
    "hero_stats_by_tournament": (
        f"tournament_id long, tournament string, hero string, {RECORD_SCHEMA}",
        *[
            (1, "Cup", "Ash", 4, 1, 5, 80),
            (1, "Cup", "Birch", 0, 2, 2, 0),
            (1, "Cup", "", 0, 1, 1, 0),
        ],
        *[(2, "Open", "Ash", 0, 1, 1, 0), (2, "Open", "Birch", 1, 0, 1, 100)],
    ),
    "matchups_by_tournament": (
        f"tournament_id long, {HERO_PAIR_SCHEMA}, {RECORD_SCHEMA}",
        *[
            (1, "Ash", "Birch", 2, 0, 2, 100),
            (1, "Birch", "Ash", 0, 2, 2, 0),
            *((1, *row) for row in BYE_AND_MIRROR_ROWS),
        ],
        *[(2, "Ash", "Birch", 0, 1, 1, 0), (2, "Birch", "Ash", 1, 0, 1, 100)],
    ),
    "top_players_by_tournament": (
        f"tournament_id long, place int, {PLAYER_SCORE_SCHEMA}",
        *[
            (1, 1, "Cy", 2, 0, 100),
            (1, 2, "Ann", 2, 1, 66.67),
            (1, 3, "Bob", 0, 2, 0),
            (1, 4, "None", 0, 1, 0),
        ],
        *[(2, 1, "Cy", 1, 1, 50), (2, 2, "Ann", 0, 0, 0), (2, 3, "Bob", 0, 0, 0)],
    ),
    "hero_tournament_matrix": (
        "hero string, tournament string, win_rate double, total_matches double, wins double",
        *[("Ash", "Cup", 80, 5, 4), ("Birch", "Cup", 0, 2, 0), ("", "Cup", 0, 1, 0)],
        *[
            ("Ash", "Open", 0, 1, 0),
            ("Birch", "Open", 100, 1, 1),
            ("", "Open", 0, 0, 0),
        ],
    ),
    "comparison_top_heroes": (
        "metric string, place int, hero string, tournaments long, mean_value double",
        *[
            ("win_rate", 1, "Birch", 2, 50),
            ("win_rate", 2, "Ash", 2, 40),
            ("win_rate", 3, "", 1, 0),
        ],
        *[
            ("total_matches", 1, "Ash", 2, 3),
            ("total_matches", 2, "Birch", 2, 1.5),
            ("total_matches", 3, "", 1, 1),
        ],
        *[
            ("wins", 1, "Ash", 2, 2),
            ("wins", 2, "Birch", 2, 0.5),
            ("wins", 3, "", 1, 0),
        ],
    ),
    "tournament_standings": (
        "tournament_id long, player string, wins long, losses long, opponent_wins long, rank long",
        *[(1, "Cy", 2, 0, 1, 1), (1, "Ann", 1, 1, 2, 2), (1, "Bob", 0, 1, 1, 3)],
        *[(2, "Cy", 1, 1, 0, 1), (2, "Ann", 0, 0, 0, 2), (2, "Bob", 0, 0, 0, 2)],
    ),
    "hero_top_cut_conversion": (
        "hero string, entries long, top_cuts long, firsts long, conversion double",
        *[("Ash", 3, 3, 1, 1), ("Birch", 3, 2, 1, 0.67)],
    ),
    "knockout_brackets": (
        "tournament_id long, match_id long, round_num int, stage long, winner string, winning_hero string, "
        "winning_deck string, next_match_id long",
        *[(1, 1, 1, 4, "Ann", "Ash", "a1", 3), (1, 2, 1, 4, "Cy", "Ash", None, 3)],
        (1, 3, 2, 2, "Cy", "Ash", "a2", None),
    ),
    "cut_chances": (
        "swiss_rounds int, cut_size long, round_num int, wins long, standings long, made_cut long, chance double",
    ),
    "match_log_audit": (
        "tournament_id long, match_count long, repeated_rows long, byes long, no_winner long, unknown_winner long, "
        "self_matches long, undated long, double_booked long, missing_rounds long",
        *[(1, 3, 1, 1, 0, 0, 0, 0, 0, 0), (2, 2, 0, 0, 1, 0, 1, 0, 0, 1)],
    ),
    "decklist_catalogue": (
        ENTRY_SCHEMA,
        *[
            ("Ann", "Ash", "a1", "Cup"),
            ("Ann", "Ash", "a2", "Open"),
            ("Bob", "Birch", "b", "Open"),
        ],
        *[
            ("Cy", "Ash", None, "Open"),
            ("Cy", "Ash", "a2", "Cup"),
            ("Cy", "Birch", None, "Open"),
        ],
        ("None", "", None, "Cup"),
    ),
    "decklist_filter": (
        "player string, hero string, tournament string",
        ("Ann", "Ash", "Cup"),
        ("Cy", "Ash", "Cup"),
    ),
    "decklist_options": (
        "facet string, choice string, decklists long",
        *[
            ("tournament", "Cup", 2),
            ("tournament", "Open", 2),
            ("hero", "Ash", 3),
            ("hero", "Birch", 1),
        ],
        *[("player", "Ann", 2), ("player", "Bob", 1), ("player", "Cy", 1)],
    ),
    "first_decklist": (
        f"{ENTRY_SCHEMA}, card_lines int",
        ("Ann", "Ash", "a2", "Open", 2),
        ("Bob", "Birch", "b", "Open", 1),
    ),
    "deck_scouting_job": (
        f"{ENTRY_SCHEMA}, pos int, section string, card string, quantity string, card_share double",
        ("Ann", "Ash", "a1", "Cup", 1, "Pitch 1", "x", "3", 1),
        ("Ann", "Ash", "a1", "Cup", 2, "Pitch 1", "y", "3", 0.5),
        ("Cy", "Ash", "a2", "Cup", 1, "Pitch 1", "x", "3", 1),
        ("Cy", "Ash", "a2", "Cup", 2, "Pitch 1", "z", "3", 0.5),
        ("Bob", "Birch", "b", "Open", 1, "Pitch 1", "x", "3", 1),
    ),
    "deck_revisions": (
        "player string, hero string, match_id long, side int, played_at timestamp, old_deck string, new_deck string, "
        "card string, old_copies long, new_copies long",
        *[
            ("Ann", "Ash", 4, 1, LATER, "a1", "a2", "y", 3, None),
            ("Ann", "Ash", 4, 1, LATER, "a1", "a2", "z", None, 3),
        ],
    ),
    "card_usage_by_hero": (
        "hero string, card string, decks long, deck_share double, copies long",
        *[
            ("Ash", "x", 2, 1, 6),
            ("Ash", "y", 1, 0.5, 3),
            ("Ash", "z", 1, 0.5, 3),
            ("Birch", "x", 1, 1, 3),
        ],
    ),
    "card_monthly_trend": (
        "month date, hero string, card string, decks long, deck_share double",
        *[
            (NOVEMBER, "Ash", "x", 2, 1),
            (NOVEMBER, "Ash", "y", 1, 0.5),
            (NOVEMBER, "Ash", "z", 1, 0.5),
        ],
        *[(APRIL, "Ash", "x", 1, 1), (APRIL, "Ash", "z", 1, 1)],
        *[(NOVEMBER, "Birch", "x", 1, 1), (APRIL, "Birch", "x", 1, 1)],
    ),
    "hero_pitch_profile": (
        "hero string, section string, mean_copies double, share double",
        *[("Ash", "Pitch 1", 6, 1), ("Birch", "Pitch 1", 3, 1)],
    ),
    "card_win_rates": (
        "hero string, card string, matches_with long, wins_with long, win_rate_with double, win_rate_without double",
        *[
            ("Ash", "x", 3, 2, 66.67, None),
            ("Ash", "y", 2, 1, 50, 100),
            ("Ash", "z", 1, 1, 100, 50),
        ],
        ("Birch", "x", 1, 0, 0, None),
    ),
    "match_upsert": (
        f"{MATCH_SCHEMA}, rescrape_id long",
        *[
            (*whole(row), row.get("rescrape_id"))
            for row in (*MATCH_LOG[1:4], RESCRAPES[0], MATCH_LOG[5], RESCRAPES[2])
        ],
    ),
    "archive_cleaning_job": (
        f"{MATCH_SCHEMA}, repaired boolean",
        *[
            (*whole(row), False)
            for row in (*MATCH_LOG[1:4], RESCRAPES[0], MATCH_LOG[5], RESCRAPES[2])
        ],
    ),
    "incremental_matchups": (
        f"{HERO_PAIR_SCHEMA}, {RECORD_SCHEMA}",
        *[
            ("Ash", "Birch", 2, 2, 4, 50),
            ("Birch", "Ash", 2, 2, 4, 50),
            *BYE_AND_MIRROR_ROWS,
        ],
    ),
    "stream_match_dedup": (MATCH_SCHEMA, *map(whole, MATCH_LOG[1:])),
    "stream_decklist_catalogue": (
        "player string, hero string, decklist_url string, last_match_id long, tournament string, card_lines int",
        *[("Ann", "Ash", "a1", 3, "Cup", 2), ("Ann", "Ash", "a2", 4, "Open", 2)],
        *[("Bob", "Birch", "b", 4, "Open", 1), ("Cy", "Ash", "a2", 3, "Cup", 2)],
    ),
    "stream_hero_stats": (
        f"hero string, {RECORD_SCHEMA}",
        *[("Ash", 4, 2, 6, 66.67), ("Birch", 1, 2, 3, 33.33), ("", 0, 1, 1, 0)],
    ),
    "stream_rolling_hero_window": (
        "window_start timestamp, hero string, appearances long, wins long, losses long",
        *[
            (START_TIME - timedelta(weeks=weeks_ago), *row)
            for weeks_ago in range(4)
            for row in (("Ash", 5, 4, 1), ("Birch", 2, 0, 2))
        ],
        *[
            (START_TIME - timedelta(weeks=weeks_ago), "", 1, 0, 1)
            for weeks_ago in range(4)
        ],
        *[
            (LATER - timedelta(weeks=weeks_ago), *row)
            for weeks_ago in range(4)
            for row in (("Ash", 2, 0, 1), ("Birch", 2, 1, 0))
        ],
    ),
    "stream_player_form": (
        "player string, match_count long, form string, last_hero string, last_played_at timestamp",
        *[
            ("Ann", 2, "WL", "Ash", START_TIME),
            ("Bob", 1, "L", "Birch", START_TIME),
            ("Cy", 1, "W", "Ash", START_TIME),
        ],
    ),
    "stream_result_corrections": (
        "rescrape_id long, match_id long, tournament_id long, old_winner string, new_winner string",
        (1, 4, 2, None, "Bob"),
    ),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    decks = [make_deck("a1", "xy"), make_deck("a2", "xz"), make_deck("b", "x")]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        match_log=MATCH_LOG,
        match_rescrapes=RESCRAPES,
        deck_lists=decks,
    )


def comparable(value):
    return (
        round(value, 2)
        if isinstance(value, float)
        else tuple(value) if isinstance(value, list) else value
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_schema_and_rows_match_expected(spark, example, name):
    expected_schema, *expected_rows = EXPECTED[name]
    result_df = discover_jobs()[name](spark, example, **JOB_OPTIONS.get(name, {}))
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert Counter(
        tuple(map(comparable, row.values())) for row in collect_rows(result_df)
    ) == Counter(expected_rows)


def test_every_query_with_reference_sql_has_expected_results():
    sql_definitions = vars(archive_sql) | vars(streaming_sql)
    assert {
        name for name in discover_jobs() if name.upper() in sql_definitions
    } == EXPECTED.keys()
