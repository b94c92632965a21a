"""Rankings and chart data for each sheet of hero statistics.

Each sheet is stored as a single column value, so a per-sheet window partition is bounded by data a task has already read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiltyard.operators import distributions, matrices, ranking, sheets
from tiltyard.operators.sheets import SHEET_KEY
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import write_parquet
from tiltyard.sources.tables import read_table

OPPONENT = {"opponent": "Opponent"}


def hero_sheet_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse hero sheets with either header version into typed rows. Rejected sheets are quarantined."""
    with JobRun(spark, "hero_sheet_rows", data_dir, output_dir) as run:
        return _load_valid_records(run).drop(*OPPONENT)


def hero_top_bottom(
    spark: SparkSession, data_dir: str, count: int = distributions.BAND_SIZE
) -> DataFrame:
    """Return the top and bottom heroes of each sheet by win rate."""
    return _get_top_and_bottom_heroes(_read_records(spark, data_dir), count)


def win_rate_histogram(
    spark: SparkSession, data_dir: str, bins: int = distributions.HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of hero win rates for each sheet."""
    return distributions.histogram(_read_records(spark, data_dir), SHEET_KEY, bins)


def win_rate_density(
    spark: SparkSession, data_dir: str, points: int = distributions.DENSITY_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of hero win rates for each sheet."""
    return distributions.kernel_density(
        _read_records(spark, data_dir), SHEET_KEY, points
    )


def performance_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bubble chart data for each sheet: hero win rate against popularity, sized by wins."""
    return _build_bubble_chart_data(_read_records(spark, data_dir))


def optional_opponent_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format matchup matrix for the hero sheets that include the optional opponent column."""
    records = sheets.records(
        read_table(spark, data_dir, "hero_sheets"), headers.HERO_STATS | OPPONENT
    )
    return matrices.compute_mean_rate_cells(records, "opponent", SHEET_KEY)


def meta_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ranked CSV of the hero sheets and the data for the distribution and popularity charts.

    Returns every record with its rank within its sheet.
    """
    with JobRun(spark, "meta_analysis", data_dir, output_dir) as run:
        win_rate_window = Window.partitionBy(*SHEET_KEY).orderBy(
            F.desc_nulls_last("win_rate")
        )
        ranked_df = run.store(
            "steps/records",
            _load_valid_records(run).withColumn(
                "rank", F.rank().over(win_rate_window).cast("bigint")
            ),
        )
        results = headers.with_headers(
            sheets.sort_within_sheets(ranked_df, ["rank", "record_no"]),
            headers.HERO_STATS,
            *SHEET_KEY
        )
        run.export("hero_analysis_results", results)
        run.export(
            "top_and_bottom",
            _get_top_and_bottom_heroes(ranked_df, distributions.BAND_SIZE),
        )
        run.export("win_rate_histogram", distributions.histogram(ranked_df, SHEET_KEY))
        run.export(
            "win_rate_density", distributions.kernel_density(ranked_df, SHEET_KEY)
        )
        run.export("performance_bubbles", _build_bubble_chart_data(ranked_df))
        matrix_cells = matrices.compute_mean_rate_cells(
            ranked_df, "opponent", SHEET_KEY
        )
        run.export(
            "opponent_matrix",
            matrices.pivot_by_hero(
                matrix_cells, [*SHEET_KEY, "hero"], "opponent", "win_rate"
            ),
        )
    return ranked_df.drop(*OPPONENT)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.records(
        read_table(spark, data_dir, "hero_sheets"), headers.HERO_STATS
    )


def _load_valid_records(run: JobRun) -> DataFrame:
    raw_sheets = run.read("hero_sheets")
    run.export(
        "quarantine/refused_sheets",
        sheets.get_rejected_sheets(raw_sheets, headers.HERO_STATS),
        write_parquet,
    )
    return sheets.records(raw_sheets, headers.HERO_STATS, OPPONENT)


def _get_top_and_bottom_heroes(records: DataFrame, count: int) -> DataFrame:
    top_bottom_df = distributions.top_and_bottom(
        records,
        [*ranking.leaderboard_order("hero"), F.asc("record_no")],
        SHEET_KEY,
        count,
    )
    return top_bottom_df.select(
        "sheet_id", "band", "place", "hero", "win_rate", "total_matches"
    )


def _build_bubble_chart_data(records: DataFrame) -> DataFrame:
    bubbles_df = distributions.with_bubble_size(records, SHEET_KEY)
    return bubbles_df.select(
        "sheet_id",
        "record_no",
        "hero",
        "total_matches",
        "win_rate",
        "wins",
        "bubble_size",
    )
