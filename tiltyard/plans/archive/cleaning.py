"""Data cleaning job for the raw match archive."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import cleaning
from tiltyard.operators.corrections import get_latest_versions
from tiltyard.plans.run import JobRun
from tiltyard.sinks.filesystem import qualify_path


def archive_cleaning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive for downstream statistics and models, and log every repair.

    Rescrapes are applied first. Player names that differ only in case, spacing, accents or punctuation are then
    normalized to the spelling with the most matches, unless two variants appear in the same round. Hero names that
    differ only in case are normalized likewise, a missing hero is filled in from the side's deck if it lists exactly
    one, and a winner that matches neither player is cleared.

    Writes the ``match_log`` table, so that ``output_dir`` can be the ``data_dir`` of other jobs, plus ``repair_log``,
    ``reports/unmerged_names`` and ``reports/blank_heroes``. Returns the matches with a ``repaired`` flag.
    """
    if output_dir and qualify_path(spark, str(output_dir)) == qualify_path(
        spark, str(data_dir)
    ):
        raise ValueError("the repaired match_log needs a folder of its own")
    with JobRun(spark, "archive_cleaning_job", data_dir, output_dir) as run:
        match_log, rescrapes, deck_lists = map(
            run.read, ("match_log", "match_rescrapes", "deck_lists")
        )
        matches = run.store(
            "steps/corrected", get_latest_versions(match_log, rescrapes)
        )
        name_groups = run.store_result(
            "steps/name_groups", cleaning.name_groups, matches
        )
        hero_spellings = run.store_result(
            "steps/hero_spellings", cleaning.hero_spellings, matches
        )
        deck_heroes = run.store(
            "steps/deck_heroes",
            cleaning.deck_heroes(matches, deck_lists, hero_spellings),
        )
        repairs = run.store(
            "repair_log",
            cleaning.repair_log(matches, name_groups, hero_spellings, deck_heroes),
        )
        repaired = cleaning.apply_repairs(matches, repairs)
        cleaned_log = run.store("match_log.parquet", repaired.drop("repaired"))

        unmerged_names = name_groups.filter("clash IS NOT NULL").select(
            "main", "player", "matches", "clash.*"
        )
        run.export("reports/unmerged_names", unmerged_names)
        run.export(
            "reports/blank_heroes",
            cleaning.find_missing_heroes(cleaned_log, deck_heroes),
        )
    return repaired
