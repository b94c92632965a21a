"""Jobs that build win rate matrices and find polarized matchups from matchup statistics sheets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiltyard.operators import matrices, ranking, sheets
from tiltyard.operators.sheets import SHEET_KEY
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import write_parquet
from tiltyard.sources.tables import read_table

DEFAULT_MIN_MATCHES = 10


def matchup_sheet_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all matchup sheets, in either header version, into typed rows. Rejected sheets are quarantined."""
    with JobRun(spark, "matchup_sheet_rows", data_dir, output_dir) as run:
        return _load_valid_records(run)


def matchup_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each matchup sheet for missing data, incorrect totals and rates, duplicates and one-sided pairs."""
    return sheets.audit_matchups(
        sheets.records(
            read_table(spark, data_dir, "matchup_sheets"), headers.HERO_MATCHUPS
        )
    )


def sheet_matchup_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_matches: int = DEFAULT_MIN_MATCHES,
) -> DataFrame:
    """Return the populated cells of each sheet's hero-versus-hero matrix, using records with at least ``min_matches``.

    Writes the CSV ``matchup_matrix`` with one column per opposing hero.
    """
    with JobRun(
        spark, "sheet_matchup_matrix", data_dir, output_dir, min_matches=min_matches
    ) as run:
        return _write_matrix(run, _load_valid_records(run), min_matches)


def merge_matchup_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all matchup sheets into one table, for use when the underlying matches are unavailable.

    Writes ``hero_matchups``, which is itself a matchup sheet.
    """
    with JobRun(spark, "merge_matchup_sheets", data_dir, output_dir) as run:
        merged_df = run.store(
            "steps/merged", sheets.merge_matchups(_load_valid_records(run))
        )
        run.export(
            "hero_matchups", headers.with_headers(merged_df, headers.HERO_MATCHUPS)
        )
    return merged_df


def matchup_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = ranking.DEFAULT_POLARIZATION_THRESHOLD,
    min_matches: int = DEFAULT_MIN_MATCHES,
) -> DataFrame:
    """Compute the win rate matrix and polarized matchups for each matchup sheet.

    Writes ``matchup_matrix`` and ``polarized_matchups``, and returns the latter ranked within each sheet.
    """
    with JobRun(
        spark,
        "matchup_analysis",
        data_dir,
        output_dir,
        threshold=threshold,
        min_matches=min_matches,
    ) as run:
        records = run.store("steps/records", _load_valid_records(run))
        deviation_window = Window.partitionBy(*SHEET_KEY).orderBy(F.desc("deviation"))
        polarized_df = ranking.filter_polarized(records, threshold).withColumn(
            "rank", F.rank().over(deviation_window).cast("bigint")
        )
        layout = headers.to_underscored_layout(headers.HERO_MATCHUPS) | {
            "deviation": "Deviation"
        }
        sorted_df = sheets.sort_within_sheets(polarized_df, ["rank", "record_no"])
        run.export(
            "polarized_matchups", headers.with_headers(sorted_df, layout, *SHEET_KEY)
        )
        _write_matrix(run, records, min_matches)
    return polarized_df


def _load_valid_records(run: JobRun) -> DataFrame:
    raw_df = run.read("matchup_sheets")
    run.export(
        "quarantine/refused_sheets",
        sheets.get_rejected_sheets(raw_df, headers.HERO_MATCHUPS),
        write_parquet,
    )
    return sheets.records(raw_df, headers.HERO_MATCHUPS)


def _write_matrix(run: JobRun, records: DataFrame, min_matches: int) -> DataFrame:
    mean_rates_df = matrices.compute_mean_rate_cells(
        records.filter(F.col("total_matches") >= min_matches),
        "opponent_hero",
        SHEET_KEY,
    )
    cells_df = run.store(
        "matrix_cells", mean_rates_df.withColumn("label", F.bround("win_rate"))
    )
    run.export(
        "matchup_matrix",
        matrices.pivot_by_hero(
            cells_df, [*SHEET_KEY, "hero"], "opponent_hero", "win_rate"
        ),
    )
    return cells_df
