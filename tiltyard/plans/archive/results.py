"""Jobs that export the archive's matches as result tables."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import matches as m
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import BucketedFiles, compute_bucket_count

HISTORY_FILES = BucketedFiles(("player",), "parquet")


def match_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every logged match with its round label and winning hero, and write the CSV ``match_results``."""
    with JobRun(spark, "match_results", data_dir, output_dir) as run:
        results = m.match_results(run.read("match_log"))
        run.export(
            "match_results",
            headers.with_headers(results, headers.MATCH_RESULTS, "tournament"),
        )
    return results.select(
        "match_id", "tournament", "round", *m.MATCH_FIELDS, "winning_hero"
    )


def player_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: int | None = None,
) -> DataFrame:
    """Build every player's match history, with one row per side of each logged match.

    Writes ``player_details`` bucketed by player, so that ``read_player_history`` reads only one bucket.
    ``folders`` sets the number of buckets, which by default is derived from the size of the match log.
    """
    with JobRun(spark, "player_details", data_dir, output_dir, folders=folders) as run:
        details = m.player_details(run.read("match_log")).select(
            "match_id",
            "side",
            "tournament",
            "round",
            "player",
            "hero",
            "opponent",
            "opponent_hero",
            "result",
        )
        folders = folders or compute_bucket_count(run.input_bytes("match_log"))
        run.export("player_details", details, HISTORY_FILES.writer(folders))
    return details


def read_player_history(spark: SparkSession, output_dir: str, player: str) -> DataFrame:
    """Read one player's rows from the output of ``player_details``."""
    return HISTORY_FILES.fetch(spark, f"{output_dir}/player_details", player)
