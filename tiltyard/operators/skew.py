"""Joins and running totals for skewed data, where one key may account for a large share of all rows."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiltyard.sinks.scratch import materialize

ROWS_PER_SHARD = 50_000
MAX_HOT_KEYS = 10_000
_ALL_BEFORE = (Window.unboundedPreceding, -1)

# Maps each column name to its aggregate function, either ``sum`` or ``max``.
MergeFunctions = Mapping[str, Callable[[str], Column]]


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half the cores would be idle."""
    return 2 * df.rdd.getNumPartitions() <= get_parallelism(df)


def get_parallelism(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return frame.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions of the DataFrame's session."""
    return int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
        or get_parallelism(frame)
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a compute-heavy scan with few partitions across all cores; leave larger scans unchanged."""
    return df.repartition(get_parallelism(df), key) if leaves_cores_idle(df) else df


def repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise coalesce partitions based on their pre-explode size."""
    # Partition by the key's hash, because Spark optimizes away a repartition on the preceding aggregation's key.
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*key))


def join_large_payload(
    df: DataFrame, payload_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join narrow rows to a table of pages or card lists, streaming that table through a shuffle hash join without a sort.

    Such a table compresses so well that Spark would underestimate its size from its files and broadcast it.
    """
    return df.hint("shuffle_hash").join(payload_df, on)


def join_skewed_lookup(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with hot keys to a lookup table that was aggregated to one row per key.

    Spark splits a skewed join only when both sides are shuffled for it, and an aggregate on the join key
    is not reshuffled. Materializing the table first lets Spark broadcast it if small, or split hot keys otherwise.
    """
    return df.join(materialize(table), on, how)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, each with the number of shards that its rows are salted into.

    Use for joins whose skew Spark cannot detect or split: those that fan out rows, and those that feed an
    aggregate. At most ``MAX_HOT_KEYS`` keys are tracked, so any other key is small or holds under 0.01% of
    the rows. The set of hot keys affects only performance, never the join result.
    """

    key: Sequence[str]
    shards: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
    ) -> "HotKeys":
        """Count rows per key and collect the hashes of keys with more than ``rows_per_shard`` rows."""
        counts = (
            df.groupBy(F.xxhash64(*key)).count().filter(F.col("count") > rows_per_shard)
        )
        top_keys = counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
        max_shards = 4 * get_shuffle_partitions(df)
        return cls(
            key,
            {
                key_hash: min(math.ceil(count / rows_per_shard), max_shards)
                for key_hash, count in top_keys
            },
        )

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.expr(
            f"{self._hash} IN ({', '.join(f'{key_hash}L' for key_hash in self.shards)})"
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.key)})"

    def join(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Perform an inner join, salting the hot keys of ``df`` and replicating the matching rows of ``other``."""
        if not self.shards:
            return df.join(other, list(self.key))
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.shards.items()
        )
        num_shards = F.when(
            self.is_hot(), F.expr(f"map({map_entries})[{self._hash}]")
        ).otherwise(1)
        # Derive the salt from the row's content so that shard assignment is deterministic across task retries.
        salted = df.withColumn("_shard", F.pmod(F.hash(*df.columns), num_shards))
        replicated = other.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        # An explicit partition count stops Spark from coalescing shards that are small before the join.
        salted_key = [*self.key, "_shard"]
        return (
            salted.repartition(get_shuffle_partitions(df), *salted_key)
            .join(replicated, salted_key)
            .drop("_shard")
        )


def with_history(
    df: DataFrame,
    hot_keys: HotKeys,
    instant: str,
    ties: Sequence[str],
    previous: Mapping[str, str],
    totals: Mapping[str, str],
    strictly_earlier: bool,
) -> DataFrame:
    """Add lagged values and running totals over the preceding rows with the same ``hot_keys.key``.

    Rows are ordered by the timestamp column ``instant`` and then by ``ties``; with ``strictly_earlier``, rows
    with the same timestamp are excluded from each other's history. ``previous`` maps new columns to columns taken
    from the last preceding row, and ``totals`` maps new columns to columns summed over all preceding rows.

    Hot keys are range-partitioned by sampling, so their rows spread evenly even if most share one timestamp.
    """
    agg_inputs = {name: F.col(source) for name, source in totals.items()}
    agg_inputs |= {
        name: F.struct(instant, *ties, F.col(source).alias("value"))
        for name, source in previous.items()
    }
    merge_funcs = dict.fromkeys(totals, F.sum) | dict.fromkeys(previous, F.max)
    key = list(hot_keys.key)
    df = (materialize(df) if hot_keys.shards else df).withColumns(agg_inputs)
    if strictly_earlier:
        preceding_window = (
            Window.partitionBy(key)
            .orderBy(F.unix_micros(instant))
            .rangeBetween(*_ALL_BEFORE)
        )
    else:
        preceding_window = (
            Window.partitionBy(key).orderBy(instant, *ties).rowsBetween(*_ALL_BEFORE)
        )

    merged = _merge_over_window(
        df.filter(~hot_keys.is_hot()) if hot_keys.shards else df,
        merge_funcs,
        preceding_window,
    )
    if hot_keys.shards and strictly_earlier:
        per_timestamp = _merge_by_group(
            df.filter(hot_keys.is_hot()), merge_funcs, [*key, instant]
        )
        hot_history = _merge_preceding_by_ranges(
            per_timestamp, merge_funcs, key, [instant]
        )
        merged = merged.unionByName(
            join_skewed_lookup(
                df.filter(hot_keys.is_hot()).drop(*merge_funcs),
                hot_history,
                [*key, instant],
            )
        )
    elif hot_keys.shards:
        merged = merged.unionByName(
            _merge_preceding_by_ranges(
                df.filter(hot_keys.is_hot()), merge_funcs, key, [instant, *ties]
            )
        )

    history_columns = {name: F.coalesce(name, F.lit(0)) for name in totals} | {
        name: F.col(name)["value"] for name in previous
    }
    return merged.withColumns(history_columns)


def _merge_preceding_by_ranges(
    df: DataFrame, merge_funcs: MergeFunctions, key: list[str], order_by: list[str]
) -> DataFrame:
    """Aggregate preceding rows per key, combining a window within each range partition with aggregates of earlier ranges."""
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *key, *order_by)
    with_range_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    range_key = [*key, "_range"]
    within_range = _merge_over_window(
        with_range_id,
        merge_funcs,
        Window.partitionBy(range_key).orderBy(order_by).rowsBetween(*_ALL_BEFORE),
    )
    preceding_ranges_window = (
        Window.partitionBy(key).orderBy("_range").rowsBetween(*_ALL_BEFORE)
    )
    prefix_aggregates = _merge_over_window(
        _merge_by_group(with_range_id, merge_funcs, range_key),
        merge_funcs,
        preceding_ranges_window,
    )
    joined = within_range.join(
        prefix_aggregates.select(*range_key, F.struct(*merge_funcs).alias("_carried")),
        range_key,
    )

    def combine_with_prefix(name: str) -> Column:
        local = F.col(name)
        prefix = F.col("_carried")[name]
        return (
            F.coalesce(local + prefix, local, prefix)
            if merge_funcs[name] is F.sum
            else F.greatest(local, prefix)
        )

    return joined.withColumns(
        {name: combine_with_prefix(name) for name in merge_funcs}
    ).drop("_range", "_carried")


def _merge_over_window(
    df: DataFrame, merge_funcs: MergeFunctions, window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: merge(name).over(window) for name, merge in merge_funcs.items()}
    )


def _merge_by_group(
    df: DataFrame, merge_funcs: MergeFunctions, group_by: list[str]
) -> DataFrame:
    return df.groupBy(group_by).agg(
        *(merge(name).alias(name) for name, merge in merge_funcs.items())
    )
