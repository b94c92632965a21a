"""Alerts for match results that were corrected after they were first scraped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import SECONDS_PER_DAY, epoch_period_index
from tiltyard.streaming.ingest import deduplicate_match_stream
from tiltyard.streaming.run import FILES_PER_BATCH, StreamRun

ALERT_HOURS = 168
MICROSECONDS_PER_HOUR = 3_600_000_000
JOIN_PERIOD_SECONDS = 28 * SECONDS_PER_DAY


def stream_result_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append a row to the ``alerts`` table when a rescrape within a week differs from the originally logged winner."""
    with StreamRun(
        spark, "stream_result_corrections", data_dir, output_dir, files_per_batch, every
    ) as run:
        matches_df = deduplicate_match_stream(
            run.read("match_log").select(
                "match_id", "tournament_id", "winner", "scraped_at"
            )
        )
        read_alerts = run.append(
            "alerts", detect_winner_conflicts(matches_df, run.read("match_rescrapes"))
        )
    return read_alerts()


def detect_winner_conflicts(
    matches_df: DataFrame, rescrapes_df: DataFrame
) -> DataFrame:
    """Return rescrapes made within ``ALERT_HOURS`` after the logged match that report a different winner.

    The join key includes the rescrape's time period to limit skew from matches that are rescraped indefinitely.
    Each logged row is replicated to the one or two periods that its alert window overlaps.
    """
    scraped_at = F.col("scraped_at")
    # Adding an interval would count calendar days, whose length varies with daylight saving time.
    deadline = F.timestamp_micros(
        F.unix_micros(scraped_at) + ALERT_HOURS * MICROSECONDS_PER_HOUR
    )
    period = epoch_period_index(scraped_at, JOIN_PERIOD_SECONDS)
    old_results_df = matches_df.select(
        "match_id",
        "tournament_id",
        F.col("winner").alias("old_winner"),
        scraped_at.alias("logged_at"),
        deadline.alias("deadline"),
        F.explode(
            F.sequence(period, epoch_period_index(deadline, JOIN_PERIOD_SECONDS))
        ).alias("period"),
    )
    new_results_df = rescrapes_df.select(
        "rescrape_id",
        "match_id",
        F.col("winner").alias("new_winner"),
        scraped_at,
        period.alias("period"),
    )
    return (
        new_results_df.join(old_results_df, ["match_id", "period"])
        .filter(
            "scraped_at > logged_at AND scraped_at <= deadline AND NOT old_winner <=> new_winner"
        )
        .select("rescrape_id", "match_id", "tournament_id", "old_winner", "new_winner")
    )
