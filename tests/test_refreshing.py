"""Tests for tournament refresh: detecting rounds due for a refetch and rewriting only changed tournaments."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import plain
from tests.support.compare import (
    stringify_rows,
    assert_same_rows,
    select_columns,
    read_csv_folder,
    read_lines,
    collect_rows,
)
from tests.support.tables import (
    START_TIME,
    fetch,
    read_rows,
    results_link,
    row_html,
    seat_html,
    write_tables,
)
from tests.test_crawl_jobs import expected_result_tables
from tests.test_fetching import make_stub_fetcher
from tiltyard.plans.crawl import refreshing
from tiltyard.plans.crawl.refreshing import read_result_table, tournament_refresh_job

CUP = results_link("cup")
OPEN = results_link("open")


def result_html_with_winner(winner: str) -> str:
    return row_html(
        seat_html("Ann", "Ash", winner == "Ann"),
        seat_html("Bob", "Birch", winner == "Bob"),
    )


def read_winners(spark, output_dir) -> list[tuple]:
    results_df = read_result_table(spark, str(output_dir), "1_match_results")
    return sorted(
        map(tuple, results_df.select("Tournament", "Round", "Winner").collect())
    )


def test_refresh_matches_brute_force(spark, data_dir, tmp_path):
    fetches = read_rows(data_dir, "round_pages")
    since = sorted([START_TIME, *(row["fetched_at"] for row in fetches)])[
        len(fetches) * 9 // 10
    ]
    baseline_dir = write_tables(
        tmp_path / "earlier",
        round_pages=[row for row in fetches if row["fetched_at"] < since],
    )
    fresh_urls = {
        row["url"]
        for row in fetches
        if row["fetched_at"] >= since and row["status"] in (200, 404)
    }
    urls = [
        url
        for tournament in plain.valid_urls(data_dir)
        for url in plain.visited_round_urls(data_dir, tournament, 3)
    ]
    expected = []
    for url in urls:
        old_matches, new_matches = (
            select_columns(
                plain.filter_valid_matches(plain.current_rows(input_dir).get(url, [])),
                f"row_idx {plain.MATCH_FIELDS}",
            )
            for input_dir in (baseline_dir, data_dir)
        )
        state = {
            "old_match_count": len(old_matches),
            "match_count": len(new_matches),
            "changed": old_matches != new_matches,
        }
        expected.append(
            plain.parse_round_url(url) | state | {"due": url not in fresh_urls}
        )

    result_df = tournament_refresh_job(spark, data_dir, tmp_path / "out", since=since)

    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "bigint",
        "boolean",
        "boolean",
    ]
    assert_same_rows(result_df, expected)
    [refresh_dir] = (tmp_path / "out/refreshes").iterdir()
    assert sorted(read_lines(refresh_dir / "due_urls")) == sorted(
        set(urls) - fresh_urls
    )
    for name, rows in expected_result_tables(
        plain.matches_until_stop(data_dir, plain.valid_urls(data_dir), 3)
    ).items():
        assert_same_rows(
            stringify_rows(
                collect_rows(read_result_table(spark, str(tmp_path / "out"), name))
            ),
            stringify_rows(rows),
        )
    baseline_rows = expected_result_tables(
        plain.matches_until_stop(baseline_dir, plain.valid_urls(data_dir), 3)
    )["1_match_results"]
    assert_same_rows(
        read_csv_folder(tmp_path / "out/results/000000/1_match_results"),
        stringify_rows(baseline_rows),
    )


def test_rewrites_only_changed_tournaments_even_after_failed_run(
    spark, tmp_path, monkeypatch
):
    pages = [
        fetch(1, f"{CUP}1/", result_html_with_winner("Ann")),
        fetch(2, f"{OPEN}1/", result_html_with_winner("Ann")),
    ]
    pages += [
        fetch(3, f"{CUP}1/", result_html_with_winner("Bob"), minute=20),
        fetch(4, f"{OPEN}1/", result_html_with_winner("Ann") + " ", minute=20),
    ]
    pages += [fetch(5, f"{OPEN}1/", None, 503, minute=30)]
    data_dir = write_tables(
        tmp_path,
        round_pages=pages,
        link_lists=[{"list_id": 1, "body": f"{CUP}\n{OPEN}"}],
    )
    since = START_TIME + timedelta(minutes=10)
    output_dir = tmp_path / "out"
    export_fns = [refreshing.export_results]

    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            refreshing, "export_results", lambda *args: export_fns.pop()(*args)
        )
        tournament_refresh_job(spark, data_dir, output_dir, since=since)
    assert read_winners(spark, output_dir) == [
        ("Cup", "Round 1", "Ann"),
        ("Open", "Round 1", "Ann"),
    ]
    for _ in range(2):
        tournament_refresh_job(spark, data_dir, output_dir, since=since)

    assert read_winners(spark, output_dir) == [
        ("Cup", "Round 1", "Bob"),
        ("Open", "Round 1", "Ann"),
    ]
    assert [
        version_dir.name for version_dir in sorted(output_dir.glob("results/0*"))
    ] == ["000000", "000001"]
    assert {
        row["tournament"]
        for row in read_csv_folder(output_dir / "results/000001/decklists")
    } == {"Cup"}
    assert read_result_table(spark, str(output_dir), "decklists").count() == 4


def test_builds_tables_from_single_url_and_refetches_missing_round(spark, tmp_path):
    def run_refresh(responses: dict) -> list:
        options = {
            "tournaments": [CUP[:-1]],
            "fetch": True,
            "fetcher": make_stub_fetcher(responses),
        }
        states_df = tournament_refresh_job(
            spark, str(tmp_path), tmp_path / "out", since=datetime.now(UTC), **options
        )
        return sorted(row[1:] for row in states_df.collect())

    run_refresh({f"{CUP}1/": result_html_with_winner("Ann")})
    states = run_refresh(
        {
            f"{CUP}1/": result_html_with_winner("Ann"),
            f"{CUP}2/": result_html_with_winner("Bob"),
            f"{CUP}5/": 503,
        }
    )

    assert states == [
        *[(1, 1, 1, False, False), (2, 0, 1, True, False)],
        *[(3, 0, 0, False, False), (4, 0, 0, False, False), (5, 0, 0, False, True)],
    ]
    assert read_winners(spark, tmp_path / "out") == [
        ("Cup", "Round 1", "Ann"),
        ("Cup", "Round 2", "Bob"),
    ]
