"""Test the crawl jobs end to end, comparing their results and output files with brute-force implementations."""

from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq

from tests.support import plain
from tests.support.compare import (
    stringify_rows,
    assert_matrix,
    assert_same_rows,
    select_columns,
    read_csv_folder,
    read_json_folder,
    read_lines,
)
from tests.support.tables import read_rows
from tiltyard.plans.crawl import calendars, lists, reports

TOURNAMENT_COLUMNS = "tournament_url tournament"
RECORD_COLUMNS = "wins losses total_matches win_rate"
PLAYER_COLUMNS = "player wins losses win_rate heroes_used"
MATCH_COLUMNS = f"round {plain.MATCH_FIELDS} winning_hero"


def select_with_headers(
    rows, columns: str, rate_header: str = "Win Rate (%)"
) -> list[dict]:
    """Select the given columns and rename them to the headers expected in the output files."""
    header_overrides = {
        "win_rate": rate_header,
        "tournament_url": "Tournament URL",
        "decklist_url": "Decklist URL",
        "list_id": "List",
    }
    for seat in (1, 2):
        header_overrides |= {
            f"p{seat}_{column}": f"Player {seat} {label}"
            for column, label in (
                ("name", "Name"),
                ("hero", "Hero"),
                ("deck", "Decklist"),
            )
        }
    return [
        {
            header_overrides.get(name, name.replace("_", " ").title()): value
            for name, value in row.items()
        }
        for row in select_columns(rows, columns)
    ]


def assert_csv(path, expected) -> None:
    assert_same_rows(read_csv_folder(path), stringify_rows(expected))


def expected_result_tables(matches) -> dict[str, list[dict]]:
    return {
        "1_match_results": select_with_headers(
            matches, f"{MATCH_COLUMNS} {TOURNAMENT_COLUMNS}"
        ),
        "2_player_stats": select_with_headers(
            plain.player_records(matches, f"{TOURNAMENT_COLUMNS} player"),
            f"{PLAYER_COLUMNS} {TOURNAMENT_COLUMNS}",
        ),
        "3_hero_stats": select_with_headers(
            plain.decided_records(matches, f"{TOURNAMENT_COLUMNS} hero"),
            f"hero {RECORD_COLUMNS} {TOURNAMENT_COLUMNS}",
        ),
        "4_hero_matchups": select_with_headers(
            plain.decided_records(matches, f"{TOURNAMENT_COLUMNS} hero opponent_hero"),
            f"hero opponent_hero {RECORD_COLUMNS} {TOURNAMENT_COLUMNS}",
        ),
        "5_player_details": select_with_headers(
            plain.explode_sides(matches),
            f"player hero round opponent opponent_hero result {TOURNAMENT_COLUMNS}",
        ),
    }


def file_key(name: str) -> str:
    return "".join(char if char.isalpha() or char.isnumeric() else "_" for char in name)


def assert_matchup_matrix(output_dir, matchups, group_columns: str) -> None:
    expected = [row for row in matchups if row["total_matches"] >= 5]
    assert_matrix(
        output_dir / "matchup_matrix",
        expected,
        f"{group_columns} hero",
        "opponent_hero",
        "win_rate",
    )


def test_tournament_results_job(spark, data_dir, tmp_path):
    matches = plain.matches_until_stop(data_dir, plain.valid_urls(data_dir), 3)

    result_df = reports.tournament_results_job(spark, data_dir, tmp_path)

    assert_same_rows(
        result_df, plain.decided_records(matches, f"{TOURNAMENT_COLUMNS} hero")
    )
    for name, expected in expected_result_tables(matches).items():
        assert_csv(tmp_path / name, expected)
    sides = [
        side | {"player_name": side["player"]} for side in plain.explode_sides(matches)
    ]
    assert_csv(
        tmp_path / "decklists",
        [
            key
            for key, _ in plain.group_by(
                sides, f"player_name hero decklist_url {TOURNAMENT_COLUMNS}"
            )
        ],
    )
    rejected_links = [
        line for line in plain.validate_links(data_dir) if line["verdict"] != "ok"
    ]
    assert_csv(
        tmp_path / "quarantine/refused_links",
        select_columns(rejected_links, "list_id line_no url verdict"),
    )
    match_counts = Counter(match["tournament_url"] for match in matches)
    coverage = {
        row["tournament_url"]: int(row["match_count"])
        for row in read_csv_folder(tmp_path / "reports/coverage")
    }
    assert coverage == {url: match_counts[url] for url in plain.valid_urls(data_dir)}


def test_player_files_job(spark, data_dir, tmp_path):
    matches = plain.matches_until_stop(
        data_dir, plain.valid_urls(data_dir), 1, link_text=""
    )
    sides = [
        side | {"file_key": file_key(side["player"]), "player_hero": side["hero"]}
        for side in plain.explode_sides(matches)
    ]
    history_columns = (
        "tournament_url round file_key player player_hero opponent opponent_hero result"
    )
    matchups = [
        row | {"file_key": file_key(row["hero"])}
        for row in plain.decided_records(matches, "tournament_url hero opponent_hero")
    ]

    assert_same_rows(
        reports.player_files_job(spark, data_dir, tmp_path),
        select_columns(sides, f"{history_columns} row_idx side"),
    )

    for name, rows, columns in (
        (
            "match_results",
            matches,
            "round p1_name p1_hero p2_name p2_hero winner winning_hero",
        ),
        (
            "player_stats",
            plain.player_records(matches, "tournament_url player"),
            PLAYER_COLUMNS,
        ),
        (
            "hero_stats",
            plain.decided_records(matches, "tournament_url hero"),
            f"hero {RECORD_COLUMNS}",
        ),
        ("player_details", sides, history_columns),
        ("hero_matchups", matchups, f"hero opponent_hero {RECORD_COLUMNS} file_key"),
    ):
        assert_csv(
            tmp_path / name,
            select_with_headers(rows, f"{columns} tournament_url", "Win Rate"),
        )
    for read_file, rows in (
        (reports.read_player_file, sides),
        (reports.read_hero_file, matchups),
    ):
        row_counts = Counter((row["tournament_url"], row["file_key"]) for row in rows)
        for key in {
            min(row_counts, default=("none", "")),
            max(row_counts, default=("none", "")),
        }:
            assert (
                len(read_file(spark, str(tmp_path), *key).collect()) == row_counts[key]
            )


def test_tournament_report_job(spark, data_dir, tmp_path):
    matches_by_url = {
        line["url"]: plain.well_formed_matches(data_dir, line["url"])
        for line in plain.lines(data_dir)
    }
    all_matches = [match for matches in matches_by_url.values() for match in matches]
    expected = [
        key
        | {
            "match_count": len(matches),
            "hero_order": [
                row["hero"]
                for row in plain.sort_by_win_rate(
                    plain.decided_records(matches, "hero"), "hero"
                )
            ],
            "top_players": [
                row["player"]
                for row in plain.sort_by_win_rate(
                    plain.player_records(matches, "player"), "player"
                )
            ][:20],
            "matrix_cells": sum(
                row["total_matches"] >= 5
                for row in plain.decided_records(matches, "hero opponent_hero")
            ),
        }
        for key, matches in plain.group_by(all_matches, TOURNAMENT_COLUMNS)
    ]

    assert_same_rows(reports.tournament_report_job(spark, data_dir, tmp_path), expected)

    for name, records in expected_result_tables(all_matches).items():
        assert_same_rows(
            read_json_folder(tmp_path / "tournament_data_20250701" / name), records
        )
    for name, column, header in (
        ("hero_ranking", "hero_order", "Hero"),
        ("top_players", "top_players", "Player"),
    ):
        actual = {
            (row["Tournament URL"], int(row["Place"]), row[header])
            for row in read_csv_folder(tmp_path / name)
        }
        assert actual == {
            (row["tournament_url"], *ranked)
            for row in expected
            for ranked in enumerate(row[column], 1)
        }
    assert_matchup_matrix(
        tmp_path,
        plain.decided_records(all_matches, f"{TOURNAMENT_COLUMNS} hero opponent_hero"),
        TOURNAMENT_COLUMNS,
    )
    unloaded_lines = [
        line | {"tournament_url": line["url"]}
        for line in plain.lines(data_dir)
        if not matches_by_url[line["url"]]
    ]
    assert_csv(
        tmp_path / "reports/unloaded_lines",
        select_columns(unloaded_lines, "list_id line_no tournament_url"),
    )
    dropped_fetch_ids = {
        row["fetch_id"]
        for row in plain.all_result_rows(data_dir)
        if plain.is_malformed(row) and row["tournament_url"] in matches_by_url
    }
    assert {
        int(row["fetch_id"])
        for row in read_csv_folder(tmp_path / "reports/dropped_rounds")
    } == dropped_fetch_ids


def test_tournament_comparison_job(spark, data_dir, tmp_path):
    metrics = ("win_rate", "total_matches", "wins")
    expected = []
    combined_stats = []
    compared_list_ids = set()
    for key, matches in plain.group_by(plain.listed_matches(data_dir), "list_id"):
        if len({match["line_no"] for match in matches}) < 2:
            continue
        records = plain.decided_records(
            matches, f"list_id line_no {TOURNAMENT_COLUMNS} hero"
        )
        cells = {
            tuple(cell.values()): rows
            for cell, rows in plain.group_by(records, "hero tournament")
        }
        for hero in {row["hero"] for row in records}:
            for tournament in {row["tournament"] for row in records}:
                rows = cells.get((hero, tournament), [dict.fromkeys(metrics, 0)])
                expected.append(
                    key
                    | {"hero": hero, "tournament": tournament}
                    | {metric: fmean(row[metric] for row in rows) for metric in metrics}
                )
        combined_stats += records
        compared_list_ids.add(key["list_id"])

    assert_same_rows(
        lists.tournament_comparison_job(spark, data_dir, tmp_path), expected
    )

    assert_csv(
        tmp_path / "combined_hero_stats",
        select_with_headers(
            combined_stats, f"hero {RECORD_COLUMNS} list_id {TOURNAMENT_COLUMNS}"
        ),
    )
    for metric in metrics:
        assert_matrix(
            tmp_path / f"{metric}_matrix",
            expected,
            "list_id tournament",
            "hero",
            metric,
        )
    short_list_ids = {
        int(row["list_id"]) for row in read_csv_folder(tmp_path / "reports/short_lists")
    }
    assert (
        short_list_ids
        == {row["list_id"] for row in read_rows(data_dir, "link_lists")}
        - compared_list_ids
    )


def test_tournament_aggregate_job(spark, data_dir, tmp_path):
    all_matches = plain.listed_matches(data_dir)
    expected = []
    top_players = []
    for _, matches in plain.group_by(all_matches, "list_id"):
        heroes, players = (
            plain.decided_records(matches, "list_id hero"),
            plain.player_records(matches, "list_id player"),
        )
        totals = {
            "match_count": len(matches),
            "unique_players": len(players),
            "unique_heroes": len(heroes),
        }
        expected += [hero | totals for hero in heroes]
        top_players += [
            row | {"place": rank}
            for rank, row in enumerate(
                plain.sort_by_win_rate(players, "player")[:20], 1
            )
        ]
    matchups = plain.decided_records(all_matches, "list_id hero opponent_hero")

    assert_same_rows(
        lists.tournament_aggregate_job(spark, data_dir, tmp_path), expected
    )

    assert_csv(
        tmp_path / "matches",
        select_with_headers(
            all_matches, f"{MATCH_COLUMNS} list_id {TOURNAMENT_COLUMNS}"
        ),
    )
    assert_csv(
        tmp_path / "hero_stats",
        select_with_headers(expected, f"hero {RECORD_COLUMNS} list_id"),
    )
    assert_csv(
        tmp_path / "hero_matchups",
        select_with_headers(matchups, f"hero opponent_hero {RECORD_COLUMNS} list_id"),
    )
    assert_csv(
        tmp_path / "player_stats",
        select_with_headers(
            plain.player_records(all_matches, "list_id player"),
            f"{PLAYER_COLUMNS} list_id",
        ),
    )
    assert_csv(
        tmp_path / "top_players",
        select_with_headers(top_players, f"place {PLAYER_COLUMNS} list_id"),
    )
    assert_matchup_matrix(tmp_path, matchups, "list_id")
    empty_list_ids = {
        int(row["list_id"]) for row in read_csv_folder(tmp_path / "reports/empty_lists")
    }
    assert empty_list_ids == {
        row["list_id"] for row in read_rows(data_dir, "link_lists")
    } - {match["list_id"] for match in all_matches}


def test_decklist_lookup_job(spark, data_dir, tmp_path):
    cards_by_url = plain.deck_cards(data_dir)
    sides_with_deck = [
        side
        for side in plain.explode_sides(plain.listed_matches(data_dir))
        if side["decklist_url"]
    ]
    catalogue = [
        key | {"tournament": rows[-1]["tournament"]}
        for key, rows in plain.group_by(
            sides_with_deck, "list_id player hero decklist_url"
        )
    ]
    expected = [
        first
        | {
            "cards": [
                card["card"] for card in cards_by_url.get(first["decklist_url"]) or []
            ]
        }
        for _, (first, *_) in plain.group_by(catalogue, "list_id player")
    ]

    assert_same_rows(lists.decklist_lookup_job(spark, data_dir, tmp_path), expected)

    assert_csv(
        tmp_path / "catalogue",
        select_with_headers(catalogue, "player hero decklist_url tournament list_id"),
    )
    selected_urls = {row["decklist_url"] for row in expected}
    unreadable_urls = {url for url in selected_urls if cards_by_url.get(url) is None}
    assert sorted(
        row["decklist_url"]
        for row in read_csv_folder(tmp_path / "reports/unreadable_decks")
    ) == sorted(unreadable_urls)
    assert sorted(
        pq.read_table(tmp_path / "decks")["decklist_url"].to_pylist()
    ) == sorted(selected_urls - unreadable_urls)


def test_calendar_links_job(spark, data_dir, tmp_path):
    links = plain.tournament_links(data_dir)
    followed_events = plain.followed_events(data_dir)

    result_df = calendars.calendar_links_job(spark, data_dir, tmp_path)

    assert_same_rows(
        result_df,
        select_columns(links, "calendar_url event_no card_no status results_url"),
    )
    for status in ("past", "upcoming"):
        expected_urls = sorted(
            link["results_url"] for link in links if link["status"] == status
        )
        assert (
            sorted(read_lines(tmp_path / f"tournament_links_{status}")) == expected_urls
        )
    counts = {
        row["status"]: int(row["event_count"])
        for row in read_csv_folder(tmp_path / "reports/event_counts")
    }
    assert counts == Counter(event["status"] for event in followed_events)
    events_without_resources = read_csv_folder(
        tmp_path / "reports/events_without_resources"
    )
    assert len(events_without_resources) == len(plain.calendar_events(data_dir)) - len(
        followed_events
    )


def test_calendar_to_matchups(spark, data_dir, tmp_path):
    past_urls = {
        link["results_url"]
        for link in plain.tournament_links(data_dir)
        if link["status"] == "past"
    }
    matches = plain.matches_until_stop(data_dir, past_urls, 3)
    matchups = plain.decided_records(matches, "hero opponent_hero")

    result_df = calendars.calendar_to_matchups(spark, data_dir, tmp_path)

    assert_same_rows(
        result_df,
        [row | {"polarized": not 40 < row["win_rate"] < 60} for row in matchups],
    )
    assert_csv(
        tmp_path / "matches",
        select_with_headers(matches, f"{MATCH_COLUMNS} tournament_url"),
    )
    assert_csv(
        tmp_path / "hero_matchups",
        select_with_headers(matchups, f"hero opponent_hero {RECORD_COLUMNS}"),
    )
    urls_without_matches = past_urls - {match["tournament_url"] for match in matches}
    assert_csv(
        tmp_path / "reports/links_without_matches",
        [{"tournament_url": url} for url in urls_without_matches],
    )
