"""Corpus-wide row positions and next-row lookups, without a global window."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.llm.corpus import document_id, text_hash, text_or_empty
from tiltyard.operators.skew import get_shuffle_partitions
from tiltyard.sinks.scratch import materialize

_RANGES_PER_PARTITION = 8
_MIN_ID = -(2**63)


def sort_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, range-partitioned and sorted by id, nulls first. Ties are broken by text hash."""
    return (
        documents.select(document_id(), text_or_empty(), text_hash())
        .orderBy("doc_id", "text_hash")
        .drop("text_hash")
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` text in ascending id order, wrapping around at the end.

    Null ids sort first and ties are broken by text. Ids are split into ranges at their quantiles, and each range also
    receives a copy of the next range's first document.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(documents)
    ranked_df = documents.select(document_id(), text_or_empty()).withColumn(
        "rank", F.coalesce("doc_id", F.lit(_MIN_ID))
    )
    quantiles = ranked_df.approxQuantile(
        "rank", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    boundaries = sorted(
        {_MIN_ID, *(min(int(value), -_MIN_ID - 1) for value in quantiles)}
    )
    range_starts = sorted(
        min_rank
        for _, min_rank in ranked_df.groupBy(_range_index(boundaries))
        .min("rank")
        .collect()
    ) or [0]

    source_range = F.col("range")
    is_range_start = F.col("rank") == array_literal(range_starts)[F.col("range")]
    replicated_df = ranked_df.withColumn(
        "range", _range_index(range_starts)
    ).withColumn(
        "is_guest",
        F.explode(
            F.when(is_range_start, F.array(F.lit(False), F.lit(True))).otherwise(
                F.array(F.lit(False))
            )
        ),
    )
    replicated_df = replicated_df.withColumn(
        "range",
        F.pmod(source_range - F.col("is_guest").cast("int"), F.lit(len(range_starts))),
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_guest", "rank", "text")
    )
    return (
        replicated_df.withColumn("next", next_text)
        .filter("NOT is_guest")
        .select("doc_id", "text", "next")
    )


def with_position(ordered_df: DataFrame) -> DataFrame:
    """Materialize the rows and add a zero-based global ``position`` in partition order."""
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    local_index = F.monotonically_increasing_id() % (1 << 33)
    materialized_df = materialize(
        ordered_df.withColumns(
            {"partition": F.spark_partition_id(), "position": local_index}
        )
    )
    offset = partition_offset(materialized_df.withColumn("rows", F.lit(1)), "rows")
    return materialized_df.withColumn("position", F.col("position") + offset).drop(
        "partition"
    )


def partition_offset(materialized_df: DataFrame, size_col: str) -> Column:
    """Return the sum of ``size_col`` over all rows with a lower ``partition``. Collects one sum per partition."""
    totals = dict(materialized_df.groupBy("partition").sum(size_col).collect())
    offsets = accumulate(
        (totals.get(partition, 0) for partition in range(max(totals, default=0))),
        initial=0,
    )
    return array_literal(offsets)[F.col("partition")]


def array_literal(values: Iterable[int]) -> Column:
    """Build a constant array of one or more integers. Passing them as one string takes only a single JVM call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _range_index(starts: list[int]) -> Column:
    """Return the index of the last start that is less than or equal to ``rank``, using binary search."""
    steps = array_literal(
        1 << bit for bit in reversed(range(len(starts).bit_length()))
    ).cast("array<int>")
    starts_array = array_literal(starts)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(starts_array, index + step) <= F.col("rank"), index + step
        ).otherwise(index),
    )
