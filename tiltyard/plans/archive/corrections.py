"""Jobs that incrementally update stored tables from the match log and rescrapes.

When rerun with the same ``output_dir``, they merge the current rescrapes, and also the log if it has changed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import corrections
from tiltyard.sinks.filesystem import run_if_changed
from tiltyard.sinks.keyed_table import KeyedTable
from tiltyard.sinks.scratch import make_scratch_path
from tiltyard.sources.tables import read_table, table_path


def match_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the match log and rescrapes into a table with one row per match, and return that table."""
    base_dir = output_dir or make_scratch_path(spark, "match_upsert")
    schema = corrections.get_initial_versions(
        read_table(spark, data_dir, "match_log")
    ).schema
    match_table = KeyedTable(spark, f"{base_dir}/matches", ["match_id"], schema)
    _merge_log_if_changed(
        spark,
        data_dir,
        f"{base_dir}/_run/matches",
        partial(corrections.merge_versions, match_table),
    )
    corrections.merge_versions(
        match_table, read_table(spark, data_dir, "match_rescrapes")
    )
    return match_table.read()


def incremental_matchups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build matchup counters from the match log, then update them incrementally with each batch of rescrapes."""
    base_dir = output_dir or make_scratch_path(spark, "incremental_matchups")
    counters = corrections.MatchupCounters(spark, base_dir)
    _merge_log_if_changed(spark, data_dir, f"{base_dir}/_run/counters", counters.apply)
    for batch in corrections.split_into_batches(
        read_table(spark, data_dir, "match_rescrapes"), batches
    ):
        counters.apply(batch)
    return counters.read()


def _merge_log_if_changed(
    spark: SparkSession, data_dir: str, records: str, merge: Callable[[DataFrame], None]
) -> None:
    """Merge the match log unless the state at ``records`` shows no change since the last merge. Merging is idempotent."""
    initial_versions = corrections.get_initial_versions(
        read_table(spark, data_dir, "match_log")
    )
    run_if_changed(
        spark,
        table_path(data_dir, "match_log"),
        records,
        partial(merge, initial_versions),
    )
