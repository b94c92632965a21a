"""Range-partitioned Parquet files, with a manifest of each file's key bounds and size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.sinks.scratch import materialize, get_table_bytes, temporary_tables

_FIRST, _WANTED, _LAST = range(3)


def write_range_partitioned(
    df: DataFrame, key_cols: Sequence[str], path: str, file_bytes: int
) -> None:
    """Write sorted files of about ``file_bytes``. The input is materialized so range sampling does not recompute it."""
    with temporary_tables(df.sparkSession):
        materialized_df = materialize(df)
        num_files = get_table_bytes(materialized_df) // file_bytes + 1
        partitioned_df = (
            materialized_df.repartitionByRange(num_files, *key_cols)
            if num_files > 1
            else materialized_df.coalesce(1)
        )
        partitioned_df.sortWithinPartitions(*key_cols).write.parquet(path)


def build_manifest(
    scan_df: DataFrame, key_cols: Sequence[str], folder: str
) -> DataFrame:
    """Return the ``first`` and ``last`` key and the size in ``bytes`` of each ``file`` in a scan of one ``folder``."""
    file_keys_df = scan_df.select(
        F.struct(*key_cols).alias("key"), "_metadata.file_name", "_metadata.file_size"
    )
    bounds_df = file_keys_df.groupBy("file_name", "file_size").agg(
        F.min("key"), F.max("key")
    )
    return bounds_df.toDF("file", "bytes", "first", "last").withColumn(
        "folder", F.lit(folder)
    )


def find_files_for_keys(
    manifest_df: DataFrame, folders: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return ``folder`` and ``file`` for each file whose key range contains any of the lookup keys.

    The keys are sorted together with each folder's non-overlapping file bounds, so a range that contains no key has
    adjacent bounds and is pruned. If a partition boundary falls between those bounds, that file is a false positive.
    """
    bounds_df = manifest_df.selectExpr(
        "folder", "file", f"stack(2, first, {_FIRST}, last, {_LAST}) AS (key, kind)"
    )
    lookup_df = keys_df.select(
        F.explode(F.lit(list(folders))).alias("folder"),
        F.struct(*keys_df.columns).alias("key"),
    )
    combined_df = bounds_df.unionByName(
        lookup_df.withColumn("kind", F.lit(_WANTED)), allowMissingColumns=True
    )
    indexed_df = combined_df.orderBy("folder", "key", "kind").withColumn(
        "place", F.monotonically_increasing_id()
    )
    spans_df = (
        indexed_df.filter("file IS NOT NULL")
        .groupBy("folder", "file")
        .agg(F.expr("max(place) - min(place) AS span"))
    )
    return spans_df.filter("span > 1").drop("span")
