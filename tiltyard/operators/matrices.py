"""Build hero matrices in long format (one row per cell) and wide format (pivoted for display)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators.skew import repartition_for_explode, join_skewed_lookup
from tiltyard.operators.stats import MATCHUP_KEY
from tiltyard.sinks.scratch import materialize_and_measure

# Minimum number of matches required to display a matchup: the default and the allowed range.
DEFAULT_MIN_MATCHES = 5
MIN_MATCHES_RANGE = range(1, 21)
COMPARISON_METRICS = ("win_rate", "total_matches", "wins")
COLUMNS_PER_CHUNK = 1_000
UNKNOWN_HERO_HEADER = "(no hero)"


def filter_frequent_matchups(
    matchups: DataFrame, min_matches: int = DEFAULT_MIN_MATCHES
) -> DataFrame:
    """Keep matchups with at least ``min_matches`` matches."""
    if min_matches not in MIN_MATCHES_RANGE:
        raise ValueError(
            f"min_matches must lie between 1 and {MIN_MATCHES_RANGE[-1]}, not {min_matches}"
        )
    return matchups.filter(F.col("total_matches") >= min_matches)


def compute_mean_rate_cells(
    records: DataFrame, opponent_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean win rate per hero and opponent, dropping incomplete records."""
    complete_records = records.dropna(subset=["hero", opponent_column, "win_rate"])
    return complete_records.groupBy(*by, "hero", opponent_column).agg(
        F.avg("win_rate").alias("win_rate")
    )


def densify_matrix(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    by: Sequence[str] = (),
    strip_width: int = COLUMNS_PER_CHUNK,
) -> DataFrame:
    """Fill each group's matrix with null cells for missing combinations of its row and column labels.

    Column labels are counted and hashed into chunks of about ``strip_width`` (usually a single chunk),
    and each row explodes its group's chunks. The cost is proportional to the number of output cells.
    """
    cells, metrics = materialize_and_measure(
        cells, labels=F.approx_count_distinct(column_key)
    )
    num_chunks = max(1, math.ceil(metrics["labels"] / strip_width))
    chunk_id = F.pmod(F.hash(column_key), num_chunks).alias("strip")
    label_chunks = cells.groupBy(*by, chunk_id).agg(
        F.collect_set(column_key).alias("labels")
    )
    rows = repartition_for_explode(cells.select(*by, row_key).distinct(), *by, row_key)
    rows = rows.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
    )
    is_single_chunk = num_chunks == 1 and not by
    labelled_rows = (
        rows.join(F.broadcast(label_chunks), "strip")
        if is_single_chunk
        else join_skewed_lookup(rows, label_chunks, [*by, "strip"])
    )
    grid = labelled_rows.select(*by, row_key, F.explode("labels").alias(column_key))
    return grid.join(cells, [*by, row_key, column_key], "left")


def matchup_grid(
    matchups: DataFrame, min_matches: int = DEFAULT_MIN_MATCHES
) -> DataFrame:
    """Build the dense hero-versus-hero grid with a one-decimal ``label``; matchups below ``min_matches`` are null."""
    cells = filter_frequent_matchups(matchups, min_matches).select(
        *MATCHUP_KEY, "win_rate"
    )
    return densify_matrix(cells, *MATCHUP_KEY).withColumn(
        "label", F.bround("win_rate", 1)
    )


def hero_tournament_grid(hero_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the comparison metrics for every hero and tournament title, with 0 where the hero is absent.

    Tournaments that share a title are averaged, counting only those with stats for the hero.
    """
    means = hero_stats.groupBy(*by, "hero", "tournament").agg(
        *[F.avg(name).alias(name) for name in COMPARISON_METRICS]
    )
    grid = densify_matrix(means, "tournament", "hero", by).fillna(
        0.0, list(COMPARISON_METRICS)
    )
    return grid.select(*by, "hero", "tournament", *COMPARISON_METRICS)


def pivot_by_hero(
    cells: DataFrame, row_keys: Sequence[str], pivot_column: str, value_column: str
) -> DataFrame:
    """Pivot to one column per hero in ``pivot_column``, with no limit on their number; missing cells are null.

    Only the hero names are collected to the driver, to build the header.
    """
    heroes = sorted(
        row[pivot_column] for row in cells.select(pivot_column).distinct().collect()
    )
    # Spark's pivot treats heroes that differ only in case as one column, so pivot through a map instead.
    cell_maps = cells.groupBy(*row_keys).agg(
        F.map_from_entries(F.collect_list(F.struct(pivot_column, value_column))).alias(
            "cells"
        )
    )
    return cell_maps.select(
        *row_keys, *[cell_maps["cells"][hero] for hero in heroes]
    ).toDF(*_make_unique_headers([*row_keys, *heroes]))


def build_matchup_matrix(
    matchups: DataFrame, by: Sequence[str], min_matches: int = DEFAULT_MIN_MATCHES
) -> DataFrame:
    """Build each group's wide-format win rate matrix, excluding matchups below ``min_matches``."""
    return pivot_by_hero(
        filter_frequent_matchups(matchups, min_matches),
        [*by, "hero"],
        "opponent_hero",
        "win_rate",
    )


def _make_unique_headers(names: Sequence[str]) -> list[str]:
    """Return non-empty, case-insensitively unique headers, as required by Spark's writers."""
    headers: dict[str, str] = {}
    for name in names:
        header = base_name = name or UNKNOWN_HERO_HEADER
        suffix = 1
        while header.lower() in headers:
            suffix += 1
            header = f"{base_name} ({suffix})"
        headers[header.lower()] = header
    return list(headers.values())
