"""Tests that compare the CSV sheet queries and jobs with brute-force reference implementations."""

from collections import Counter
from random import Random
from statistics import fmean, stdev

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import (
    stringify_rows,
    assert_matrix,
    assert_same_rows,
    select_columns,
    read_csv_folder,
    collect_rows,
)
from tests.support.tables import write_tables
from tiltyard.plans.importing import import_files
from tiltyard.plans.sheets import hero_sheets, matchup_sheets
from tiltyard.sinks.formats import read_csv

HERO_COLUMNS = "sheet_id record_no hero wins losses total_matches win_rate"
MATCHUP_COLUMNS = f"{HERO_COLUMNS} opponent_hero"


def accepted_sheets(data_dir: str, table: str) -> list[list[dict]]:
    return [
        records for records in plain.sheet_records(data_dir, table).values() if records
    ]


def all_records(data_dir: str, table: str) -> list[dict]:
    return [
        record for records in accepted_sheets(data_dir, table) for record in records
    ]


def drop_null_records(records, columns: str) -> list[dict]:
    return [
        record
        for record in records
        if all(record[name] is not None for name in columns.split())
    ]


def rates_by_sheet(data_dir: str) -> list[tuple[dict, list[float]]]:
    sheet_groups = plain.group_by(
        drop_null_records(all_records(data_dir, "hero_sheets"), "win_rate"), "sheet_id"
    )
    return [
        (key, [record["win_rate"] for record in records])
        for key, records in sheet_groups
    ]


def mean_rates(records, opponent_col: str) -> list[dict]:
    cells = plain.group_by(
        drop_null_records(records, f"hero {opponent_col} win_rate"),
        f"sheet_id hero {opponent_col}",
    )
    return [
        key | {"win_rate": fmean(record["win_rate"] for record in rows)}
        for key, rows in cells
    ]


def desc_nulls_last_key(value) -> float:
    return float("inf") if value is None else -value


def add_rank(records: list[dict], score_col: str) -> list[dict]:
    sorted_keys = sorted(desc_nulls_last_key(record[score_col]) for record in records)
    return [
        record | {"rank": sorted_keys.index(desc_nulls_last_key(record[score_col])) + 1}
        for record in records
    ]


@pytest.mark.parametrize(
    ("table", "query", "columns"),
    [
        ("hero_sheets", hero_sheets.hero_sheet_rows, HERO_COLUMNS),
        ("matchup_sheets", matchup_sheets.matchup_sheet_rows, MATCHUP_COLUMNS),
    ],
    ids=["heroes", "matchups"],
)
def test_sheet_rows(spark, data_dir, tmp_path, table, query, columns):
    assert_same_rows(
        query(spark, data_dir, tmp_path),
        select_columns(all_records(data_dir, table), columns),
    )
    quarantined_rows = pq.read_table(tmp_path / "quarantine/refused_sheets").to_pylist()
    sheets = plain.sheet_records(data_dir, table)
    assert sorted(row["sheet_id"] for row in quarantined_rows) == sorted(
        sheet_id for sheet_id, records in sheets.items() if records is None
    )
    assert all(
        row["reason"].startswith("no body" if row["body"] is None else "lacks ")
        for row in quarantined_rows
    )


def test_parsing_matches_csv_module_for_random_and_large_sheets(spark, tmp_path):
    rng = Random(1)

    def make_field(length: int) -> str:
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", " ", "\\", "%", ".", "7", "7", "😀"], k=length
            )
        )
        needs_quotes = any(char in text for char in '",\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    def make_body(num_records: int, max_field_length: int) -> str:
        lines = [
            [
                make_field(rng.randint(0, max_field_length))
                for _ in range(rng.randint(0, 7))
            ]
            for _ in range(num_records)
        ]
        return rng.choice(["\n", "\r\n"]).join(
            ["Hero,Wins,Losses,Total Matches,Win Rate", *map(",".join, lines)]
        )

    bodies = [make_body(5, 3) for _ in range(300)] + [
        make_body(5_000, 3),
        make_body(3, 100_000),
    ]
    data_dir = write_tables(
        tmp_path,
        hero_sheets=[
            {"sheet_id": sheet_id, "body": text} for sheet_id, text in enumerate(bodies)
        ],
    )
    assert_same_rows(
        hero_sheets.hero_sheet_rows(spark, data_dir),
        select_columns(all_records(data_dir, "hero_sheets"), HERO_COLUMNS),
    )


def test_hero_top_bottom(spark, data_dir):
    def sort_key(record: dict) -> tuple:
        return (
            desc_nulls_last_key(record["win_rate"]),
            desc_nulls_last_key(record["total_matches"]),
            record["hero"] is None,
            record["hero"] or "",
        )

    expected = []
    for records in accepted_sheets(data_dir, "hero_sheets"):
        ranked = [
            record | {"place": place}
            for place, record in enumerate(sorted(records, key=sort_key), 1)
        ]
        expected += [row | {"band": "top"} for row in ranked[:10]] + [
            row | {"band": "bottom"} for row in ranked[-10:]
        ]
    assert_same_rows(
        hero_sheets.hero_top_bottom(spark, data_dir),
        select_columns(expected, "sheet_id band place hero win_rate total_matches"),
    )


def test_win_rate_histogram(spark, data_dir):
    expected = []
    for key, rates in rates_by_sheet(data_dir):
        lo, hi = (
            (min(rates), max(rates))
            if len(set(rates)) > 1
            else (rates[0] - 0.5, rates[0] + 0.5)
        )
        counts, edges = Counter(
            min(int((rate - lo) / (hi - lo) * 20), 19) for rate in rates
        ), np.linspace(lo, hi, 21)
        expected += [
            key
            | {
                "bin": n,
                "bin_start": edges[n],
                "bin_end": edges[n + 1],
                "hero_count": counts[n],
            }
            for n in range(20)
        ]
    assert_same_rows(hero_sheets.win_rate_histogram(spark, data_dir), expected)


def test_win_rate_density(spark, data_dir):
    expected = []
    for key, rates in rates_by_sheet(data_dir):
        if len(set(rates)) > 1:
            bandwidth, grid = stdev(rates) / len(rates) ** 0.2, np.linspace(
                min(rates), max(rates), 200
            )
            densities = np.exp(-(((grid[:, None] - rates) / bandwidth) ** 2) / 2).mean(
                axis=1
            ) / (bandwidth * np.sqrt(2 * np.pi))
            expected += [
                key | {"point": n, "x": grid[n], "density": densities[n]}
                for n in range(200)
            ]
    assert_same_rows(hero_sheets.win_rate_density(spark, data_dir), expected)


def test_performance_bubbles(spark, data_dir):
    expected = []
    for records in accepted_sheets(data_dir, "hero_sheets"):
        wins = [record["wins"] for record in drop_null_records(records, "wins")]
        for record in drop_null_records(records, "hero wins total_matches win_rate"):
            expected.append(
                record
                | {
                    "bubble_size": 20
                    + 180 * (record["wins"] - min(wins)) / (max(wins) - min(wins) or 1)
                }
            )
    columns = "sheet_id record_no hero total_matches win_rate wins bubble_size"
    assert_same_rows(
        hero_sheets.performance_bubbles(spark, data_dir),
        select_columns(expected, columns),
    )


def test_optional_opponent_matrix(spark, data_dir):
    expected = mean_rates(all_records(data_dir, "hero_sheets"), "opponent")
    assert_same_rows(hero_sheets.optional_opponent_matrix(spark, data_dir), expected)


def test_meta_analysis_job(spark, data_dir, tmp_path):
    expected = [
        row
        for records in accepted_sheets(data_dir, "hero_sheets")
        for row in add_rank(records, "win_rate")
    ]

    assert_same_rows(
        hero_sheets.meta_analysis_job(spark, data_dir, tmp_path),
        select_columns(expected, f"{HERO_COLUMNS} rank"),
    )

    expected_sorted = sorted(
        expected, key=lambda row: (row["sheet_id"], row["rank"], row["record_no"])
    )
    written_rows = sorted(
        read_csv_folder(tmp_path / "hero_analysis_results"),
        key=lambda row: int(row["Sheet"]),
    )
    assert [(row["Hero"], row["Win Rate (%)"]) for row in written_rows] == [
        (row["hero"], row["win_rate"]) for row in stringify_rows(expected_sorted)
    ]
    cells = mean_rates(expected, "opponent")
    assert_matrix(
        tmp_path / "opponent_matrix", cells, "sheet_id hero", "opponent", "win_rate"
    )
    for name, query in (
        ("top_and_bottom", hero_sheets.hero_top_bottom),
        ("win_rate_histogram", hero_sheets.win_rate_histogram),
        ("win_rate_density", hero_sheets.win_rate_density),
        ("performance_bubbles", hero_sheets.performance_bubbles),
    ):
        result_df = query(spark, data_dir)
        typed_cols = [F.col(column).cast(dtype) for column, dtype in result_df.dtypes]
        assert_same_rows(
            read_csv(spark, str(tmp_path / name)).select(typed_cols),
            collect_rows(result_df),
        )


def test_matchup_sheet_audit(spark, data_dir):
    expected = []
    for records in accepted_sheets(data_dir, "matchup_sheets"):
        with_pair = [
            record | {"pair": (record["hero"] or "", record["opponent_hero"] or "")}
            for record in records
        ]
        with_counts = [
            record | {"decided": record["wins"] + record["losses"]}
            for record in drop_null_records(with_pair, "wins losses")
        ]
        balance = Counter()
        for record in with_counts:
            balance[record["pair"]] += record["wins"]
            balance[record["pair"][::-1]] -= record["losses"]
        incomplete_pairs = {
            frozenset(record["pair"])
            for record in with_pair
            if None in (record["wins"], record["losses"])
        }
        with_rate = [
            record
            for record in drop_null_records(with_counts, "win_rate")
            if record["decided"]
        ]
        issue_counts = {
            "incomplete": len(records)
            - len(drop_null_records(with_counts, "total_matches win_rate")),
            "wrong_totals": sum(
                record["total_matches"] not in (None, record["decided"])
                for record in with_counts
            ),
            "wrong_rates": sum(
                abs(row["win_rate"] - row["wins"] / row["decided"] * 100) > 0.01
                for row in with_rate
            ),
            "repeated": len(records) - len({record["pair"] for record in with_pair}),
            "unbalanced_pairs": len(
                {frozenset(pair) for pair, diff in balance.items() if diff}
                - incomplete_pairs
            ),
        }
        expected.append(
            {"sheet_id": records[0]["sheet_id"], "records": len(records)} | issue_counts
        )
    assert_same_rows(matchup_sheets.matchup_sheet_audit(spark, data_dir), expected)


def test_sheet_matchup_matrix(spark, data_dir, tmp_path):
    cells = mean_rates(
        [
            row
            for row in all_records(data_dir, "matchup_sheets")
            if (row["total_matches"] or 0) >= 10
        ],
        "opponent_hero",
    )

    result_df = matchup_sheets.sheet_matchup_matrix(spark, data_dir, tmp_path)

    assert_same_rows(
        result_df, [cell | {"label": round(cell["win_rate"])} for cell in cells]
    )
    assert_matrix(
        tmp_path / "matchup_matrix", cells, "sheet_id hero", "opponent_hero", "win_rate"
    )


def test_audit_and_merge_tolerate_count_overflow(spark, tmp_path):
    header = "Hero,Opponent Hero,Wins,Losses,Total Matches,Win Rate (%)\n"
    huge_count = "9" * 18
    bodies = [
        header + f"Ash,Birch,{huge_count},0,{huge_count},100\n" * 10,
        header + "Elm,Elm,1,1,2,50\n",
    ]
    data_dir = write_tables(
        tmp_path,
        matchup_sheets=[{"sheet_id": n, "body": body} for n, body in enumerate(bodies)],
    )

    audit_df = matchup_sheets.matchup_sheet_audit(spark, data_dir).select(
        "sheet_id", "repeated", "unbalanced_pairs"
    )

    assert sorted(map(tuple, audit_df.collect())) == [(0, 9, 1), (1, 0, 0)]
    assert sorted(
        map(tuple, matchup_sheets.merge_matchup_sheets(spark, data_dir).collect())
    ) == [
        ("Ash", "Birch", 1, None, 0, None, 100.0),
        ("Elm", "Elm", 1, 1, 1, 2, 50.0),
    ]


def test_merge_matchup_sheets(spark, data_dir):
    expected = []
    for key, records in plain.group_by(
        drop_null_records(
            all_records(data_dir, "matchup_sheets"), "hero opponent_hero wins losses"
        ),
        "hero opponent_hero",
    ):
        wins, losses = (
            sum(record[name] for record in records) for name in ("wins", "losses")
        )
        if total := wins + losses:
            counts = {
                "sheets": len({record["sheet_id"] for record in records}),
                "wins": wins,
                "losses": losses,
            }
            expected.append(
                key
                | counts
                | {"total_matches": total, "win_rate": round(wins / total * 100, 2)}
            )
    assert_same_rows(matchup_sheets.merge_matchup_sheets(spark, data_dir), expected)


def test_merged_sheet_round_trips_through_import(spark, awkward, tmp_path):
    merged_df = matchup_sheets.merge_matchup_sheets(spark, awkward, tmp_path / "merged")
    for _ in range(2):
        import_files(
            spark,
            str(tmp_path / "tables"),
            str(tmp_path / "merged/hero_matchups"),
            "matchup_sheets",
        )
    imported_df = matchup_sheets.matchup_sheet_rows(spark, str(tmp_path / "tables"))
    assert_same_rows(
        imported_df.drop("sheet_id", "record_no"),
        collect_rows(merged_df.drop("sheets")),
    )


def test_matchup_analysis_job(spark, data_dir, tmp_path):
    expected = []
    for records in accepted_sheets(data_dir, "matchup_sheets"):
        polarized = [
            record
            for record in drop_null_records(records, "win_rate")
            if not 40 < record["win_rate"] < 60
        ]
        expected += add_rank(
            [
                record | {"deviation": abs(record["win_rate"] - 50)}
                for record in polarized
            ],
            "deviation",
        )

    assert_same_rows(
        matchup_sheets.matchup_analysis_job(spark, data_dir, tmp_path),
        select_columns(expected, f"{MATCHUP_COLUMNS} deviation rank"),
    )

    expected_sorted = sorted(
        expected, key=lambda row: (row["sheet_id"], row["rank"], row["record_no"])
    )
    written_rows = sorted(
        read_csv_folder(tmp_path / "polarized_matchups"),
        key=lambda row: int(row["Sheet"]),
    )
    assert [
        (row["Opponent_Hero"], row["Win_Rate_(%)"], row["Deviation"])
        for row in written_rows
    ] == [
        (row["opponent_hero"], row["win_rate"], row["deviation"])
        for row in stringify_rows(expected_sorted)
    ]
    eligible_rows = [
        row
        for row in all_records(data_dir, "matchup_sheets")
        if (row["total_matches"] or 0) >= 10
    ]
    cells = mean_rates(eligible_rows, "opponent_hero")
    assert_matrix(
        tmp_path / "matchup_matrix", cells, "sheet_id hero", "opponent_hero", "win_rate"
    )
