"""Helpers for comparing tables regardless of row order and for reading job output without Spark."""

import csv
import json
import math
import re
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that columns and rows match in any order, including duplicates; floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        )
        assert rows_match, f"found    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def select_columns(rows: Iterable[dict], columns: str) -> list[dict]:
    return [{name: row[name] for name in columns.split()} for row in rows]


def stringify_rows(rows: Iterable[dict]) -> list[dict]:
    return [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]


def read_csv_folder(folder: Path) -> list[dict]:
    records = []
    for part_file in _list_part_files(folder, "csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_matrix(
    folder: Path,
    expected_cells: list[dict],
    index_cols: str,
    pivot_col: str,
    value_col: str,
) -> None:
    """Assert that the pivoted CSV contains exactly the expected cells, matched by row labels and hero column."""
    actual_cells = [
        labels
        | {
            pivot_col: re.sub(r"^\(no hero\)$| \(\d+\)$", "", header),
            value_col: float(text),
        }
        for record in read_csv_folder(folder)
        for labels in select_columns([record], index_cols)
        for header, text in record.items()
        if text and header not in labels
    ]
    expected_pairs = zip(
        stringify_rows(select_columns(expected_cells, f"{index_cols} {pivot_col}")),
        select_columns(expected_cells, value_col),
    )
    assert_same_rows(actual_cells, [labels | value for labels, value in expected_pairs])


def read_json_folder(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_lines(folder, "json")]


def read_lines(folder: Path, suffix: str = "txt") -> list[str]:
    return [
        line
        for part_file in _list_part_files(folder, suffix)
        for line in part_file.read_text("utf-8").split("\n")
        if line
    ]


def _list_part_files(folder: Path, suffix: str) -> list[Path]:
    assert folder.is_dir(), f"{folder} was not written"
    return sorted(folder.rglob(f"part-*.{suffix}"))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: dict) -> list[tuple]:
    def to_comparable(value) -> tuple:
        if isinstance(value, int | float):
            return 0, round(value, 6)
        return 1, repr(value.astimezone(UTC) if isinstance(value, datetime) else value)

    keys = [to_comparable(row[name]) for name in sorted(row)]
    return sorted(keys, key=lambda key: -key[0])
