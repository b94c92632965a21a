"""Streaming aggregations of hero and player statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.operators import matches as m
from tiltyard.operators import stats
from tiltyard.streaming.form import compute_running_form
from tiltyard.streaming.ingest import deduplicate_match_stream
from tiltyard.streaming.run import FILES_PER_BATCH, StreamRun

# Spark aligns windows to the Unix epoch, a Thursday; a four-day offset makes them start on Mondays.
FOUR_WEEKS_FROM_MONDAY = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}


def stream_hero_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert per-hero statistics into the ``leaderboard`` table as matches arrive."""
    with StreamRun(
        spark, "stream_hero_stats", data_dir, output_dir, files_per_batch, every
    ) as run:
        leaderboard_table = run.keep_current(
            "leaderboard", stats.hero_stats(run.read("match_log")), ["hero"]
        )
    return leaderboard_table.read()


def stream_rolling_hero_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Count each hero's appearances and results over four-week sliding event-time windows starting every Monday.

    Late matches update past windows in the ``windows`` table; matches with a null ``played_at`` go to ``undated``.
    """
    with StreamRun(
        spark,
        "stream_rolling_hero_window",
        data_dir,
        output_dir,
        files_per_batch,
        every,
    ) as run:
        match_log = run.read("match_log")
        run.append("undated", match_log.filter("played_at IS NULL"))
        window_counts = (
            m.explode_sides(match_log.filter("played_at IS NOT NULL"))
            .groupBy(F.window("played_at", **FOUR_WEEKS_FROM_MONDAY), "hero")
            .agg(F.count("*").alias("appearances"), *stats.count_results())
            .select(
                F.col("window.start").alias("window_start"),
                "hero",
                "appearances",
                "wins",
                "losses",
            )
        )
        windows_table = run.keep_current(
            "windows", window_counts, ["window_start", "hero"]
        )
    return windows_table.read()


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each player's last ten results and latest hero in the ``form`` table, handling out-of-order matches."""
    with StreamRun(
        spark, "stream_player_form", data_dir, output_dir, files_per_batch, every
    ) as run:
        eligible = m.filter_decided(
            m.filter_distinct_players(run.read("match_log"))
        ).filter("played_at IS NOT NULL")
        matches = deduplicate_match_stream(
            eligible.select("match_id", "played_at", *m.NAME_COLUMNS, *m.HERO_COLUMNS)
        )
        form_table = run.keep_current(
            "form", compute_running_form(m.explode_sides(matches)), ["player"]
        )
    return form_table.read()
