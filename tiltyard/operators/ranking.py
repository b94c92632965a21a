"""Ranking and top-N operators that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.sinks.scratch import materialize

DEFAULT_POLARIZATION_THRESHOLD = 60.0
TOP_PLAYERS = 20


def leaderboard_order(name_column: str) -> list[Column]:
    """Return the leaderboard sort order: win rate, then matches played, then name, with nulls last."""
    return [
        F.desc_nulls_last("win_rate"),
        F.desc_nulls_last("total_matches"),
        F.asc_nulls_last(name_column),
    ]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Intended for small groups, such as a tournament's heroes."""
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, count: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows of each group with their ``place``.

    Groups can be of any size: each task keeps only its local top rows before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(count)
    return with_row_number(candidates, order_by, by).filter(F.col("place") <= count)


def top_players(
    players: DataFrame, by: Sequence[str] = (), count: int = TOP_PLAYERS
) -> DataFrame:
    """Return the players with the highest win rates, with no minimum number of matches."""
    return top_n_per_group(players, count, leaderboard_order("player"), by)


def with_rank(
    df: DataFrame, score_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher score. Scores must not be null.

    Only each group's distinct scores are sorted, not its rows. The input is scanned twice.
    """
    return df.join(
        _rank_distinct_scores(df, score_columns, by), [*by, *score_columns], "left"
    ).select(*df.columns, "rank")


def with_rate_rank(df: DataFrame, rate_column: str = "win_rate") -> DataFrame:
    """Add a global ``rank`` by a win rate rounded to two decimals, or by a metric derived from one.

    Such a rate has at most 10,001 distinct values regardless of row count, so the ranks can be broadcast.
    """
    return df.join(
        F.broadcast(_rank_distinct_scores(df, [rate_column], by=())),
        rate_column,
        "left",
    ).select(*df.columns, "rank")


def with_global_row_number(
    df: DataFrame, key_columns: Sequence[str], alias: str
) -> DataFrame:
    """Add a 1-based global row number in key order. Keys must be unique.

    Rows are range-partitioned and numbered per partition; only the partition sizes go through a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*key_columns).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = partitioned_df.groupBy("_range").count()
    offsets = partition_sizes.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count AS _offset"
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*key_columns)
    )
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(alias)
    )


def collect_ranked_names(
    ranked_df: DataFrame, name_column: str, by: Sequence[str], alias: str
) -> DataFrame:
    """Collect each group's names into an array ordered by ``place``. Intended for short rankings."""
    return ranked_df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("place", name_column)))[name_column].alias(
            alias
        )
    )


def is_polarized(threshold: float = DEFAULT_POLARIZATION_THRESHOLD) -> Column:
    """Check whether ``win_rate`` is at least ``threshold`` or at most ``100 - threshold``."""
    if not 50 <= threshold <= 100:
        raise ValueError(f"threshold must lie between 50 and 100, not {threshold}")
    return (F.col("win_rate") >= threshold) | (F.col("win_rate") <= 100 - threshold)


def filter_polarized(
    matchups: DataFrame, threshold: float = DEFAULT_POLARIZATION_THRESHOLD
) -> DataFrame:
    """Keep polarized matchups and add their absolute ``deviation`` from a 50% win rate."""
    return matchups.filter(is_polarized(threshold)).withColumn(
        "deviation", F.abs(F.col("win_rate") - 50)
    )


def _rank_distinct_scores(
    df: DataFrame, score_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    higher_scores_window = (
        Window.partitionBy(*by)
        .orderBy(*map(F.desc, score_columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(higher_scores_window), F.lit(0)) + 1
    return (
        df.groupBy(*by, *score_columns)
        .count()
        .select(*by, *score_columns, rank.alias("rank"))
    )
