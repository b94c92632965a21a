"""Tests that the tournament report aggregates each statistic once and its outputs agree on edge-case pages."""

import re

from tests.support.compare import assert_same_rows, read_csv_folder, read_json_folder
from tests.support.tables import fetch, results_link, row_html, seat_html, write_tables
from tiltyard.plans.crawl import reports
from tiltyard.plans.run import JobRun


def test_hero_and_player_stats_are_aggregated_once_for_all_outputs(
    spark, awkward, monkeypatch
):
    captured_dfs = []

    def make_spy(write_fn):
        return lambda run, name, df, *args: captured_dfs.append(df) or write_fn(
            run, name, df, *args
        )

    monkeypatch.setattr(JobRun, "store", make_spy(JobRun.store))
    monkeypatch.setattr(JobRun, "export", make_spy(JobRun.export))

    captured_dfs.append(reports.tournament_report_job(spark, awkward))

    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in captured_dfs
    )
    grouping_keys = re.findall(
        r"Aggregate \[tournament_url#\d+, tournament#\d+, (\w+)#\d+\].* sum\(wins#",
        plans,
    )
    assert sorted(grouping_keys) == ["hero", "player"]


def test_outputs_keep_empty_names_duplicate_fetches_and_undecided_tournaments(
    spark, tmp_path
):
    # The pages and players are synthetic test data.
    cup_url = results_link("cup")
    drawn_url = results_link("drawn")
    decided_page = fetch(
        1,
        f"{cup_url}1/",
        row_html(seat_html("Ann", "Ash", won=True), seat_html("", "")),
    )
    undecided_page = fetch(
        2,
        f"{drawn_url}1/",
        row_html(seat_html("Ann", "Ash"), seat_html("Bob", "Birch")),
    )
    data_dir = write_tables(
        tmp_path,
        round_pages=[
            decided_page,
            decided_page,
            undecided_page,
            fetch(3, f"{cup_url}2/", None),
            fetch(4, None, decided_page["html"]),
        ],
        link_lists=[
            {"list_id": 1, "body": f"{cup_url}\n{drawn_url}\n{cup_url}"},
            {"list_id": 2, "body": None},
        ],
    )

    summary_df = reports.tournament_report_job(
        spark, data_dir, output_dir := tmp_path / "output"
    )

    expected = [
        (cup_url, "Cup", 2, ["Ash", ""], ["Ann", ""], 0),
        (drawn_url, "Drawn", 1, [], ["Ann", "Bob"], 0),
    ]
    assert_same_rows(
        summary_df, [dict(zip(summary_df.columns, row)) for row in expected]
    )
    hero_ranking = read_csv_folder(output_dir / "hero_ranking")
    assert sorted((row["Place"], row["Hero"]) for row in hero_ranking) == [
        ("1", "Ash"),
        ("2", ""),
    ]
    hero_stats = read_json_folder(output_dir / "tournament_data_20250701/3_hero_stats")
    assert sorted((row["Hero"], row["Wins"], row["Losses"]) for row in hero_stats) == [
        ("", 0, 2),
        ("Ash", 2, 0),
    ]
    player_stats = read_json_folder(
        output_dir / "tournament_data_20250701/2_player_stats"
    )
    assert sorted(
        (row["Tournament"], row["Player"], row["Wins"], row["Heroes Used"])
        for row in player_stats
    ) == [
        ("Cup", "", 0, ""),
        ("Cup", "Ann", 2, "Ash"),
        ("Drawn", "Ann", 0, "Ash"),
        ("Drawn", "Bob", 0, "Birch"),
    ]
