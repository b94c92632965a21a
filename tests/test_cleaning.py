"""Test each archive cleaning rule on synthetic matches."""

from datetime import timedelta

import pytest

from tests.support.compare import (
    assert_same_rows,
    select_columns,
    read_csv_folder,
    collect_rows,
    run_sql,
)
from tests.support.tables import (
    START_TIME,
    make_deck,
    make_match,
    read_rows,
    write_tables,
)
from tiltyard.plans.archive import players, sql
from tiltyard.plans.archive.cleaning import archive_cleaning_job
from tiltyard.sinks.filesystem import publish
from tiltyard.sources.tables import read_table

MATCH_LOG = [
    # Spellings are ranked by distinct matches, so duplicate rows and appearing on both sides add no weight.
    *[make_match(1, "zoe ash", "zoe ash", "zoe ash", ("ASH", "ASH"))] * 4,
    make_match(2, "Bob", "Zoë Ash", "Zoë Ash", round_num=2),
    make_match(3, "Zoë Ash", "Bob", "Bob", round_num=3),
    # Two of the three spellings appear in the same round, so none of them are merged.
    make_match(4, "Jo Lee", "Bob", "Jo Lee", tournament_id=2),
    make_match(5, "jo-lee", "Cy", "Cy", tournament_id=2),
    make_match(6, "JO LEE", "Cy", "JO LEE", tournament_id=3),
    # Equally frequent spellings, the bye placeholder, and names with no letters.
    make_match(7, "ed", "None", "ed", ("Ash", ""), tournament_id=4),
    make_match(8, "Ed", "NONE", "Ed", tournament_id=5),
    make_match(9, "?", "!", "?", tournament_id=6),
    # A winner that matches a player's name only after normalization does not count as a win.
    make_match(10, "Ann", "cy", "Cy", tournament_id=7),
    make_match(11, heroes=("", ""), p1_deck="one", p2_deck="two", tournament_id=8),
    make_match(
        12, heroes=("", ""), p1_deck="miscased", p2_deck="lost", tournament_id=9
    ),
    make_match(13, heroes=("", "Birch"), p2_deck="one", tournament_id=10),
    make_match(14, winner="Nobody", tournament_id=11),
]
RESCRAPES = [
    MATCH_LOG[-1]
    | {"rescrape_id": 1, "winner": "Bob", "scraped_at": START_TIME + timedelta(days=1)}
]
DECKS = [
    make_deck("one", ["Ash", "Ash", "Helm", ""], "Hero/Equipment"),
    make_deck("two", ["Ash", "Birch"], "Hero/Equipment"),
    make_deck("miscased", ["ASH"], "Hero/Equipment"),
]


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cleaning")
    data_dir = write_tables(
        base_dir / "in",
        match_log=MATCH_LOG,
        match_rescrapes=RESCRAPES,
        deck_lists=DECKS,
    )
    return (
        data_dir,
        base_dir / "out",
        collect_rows(archive_cleaning_job(spark, data_dir, base_dir / "out")),
    )


def test_logs_every_repair_and_leaves_other_values_unchanged(spark, cleaned):
    data_dir, output_dir, result = cleaned
    repairs = sorted(
        map(tuple, spark.read.parquet(str(output_dir / "repair_log")).collect())
    )
    assert repairs == [
        (1, "p1_hero", "ASH", "Ash", "spelling"),
        (1, "p1_name", "zoe ash", "Zoë Ash", "spelling"),
        (1, "p2_hero", "ASH", "Ash", "spelling"),
        (1, "p2_name", "zoe ash", "Zoë Ash", "spelling"),
        (1, "winner", "zoe ash", "Zoë Ash", "spelling"),
        (7, "p1_name", "ed", "Ed", "spelling"),
        (7, "winner", "ed", "Ed", "spelling"),
        (10, "p2_name", "cy", "Cy", "spelling"),
        (10, "winner", "Cy", None, "names_neither_side"),
        (11, "p1_hero", "", "Ash", "named_by_deck"),
    ]
    assert {row["match_id"] for row in result if row["repaired"]} == {1, 7, 10, 11}
    assert_same_rows(result, run_sql(data_dir, sql.ARCHIVE_CLEANING_JOB))


def test_reports_unmerged_names_and_missing_heroes(cleaned):
    _, output_dir, _ = cleaned
    conflict = {
        "main": "JO LEE",
        "matches": "1",
        "tournament_id": "2",
        "round_num": "1",
    }
    unmerged = [conflict | {"player": name} for name in ("Jo Lee", "jo-lee", "JO LEE")]
    assert_same_rows(read_csv_folder(output_dir / "reports/unmerged_names"), unmerged)
    missing_heroes = select_columns(
        read_csv_folder(output_dir / "reports/blank_heroes"), "match_id side reason"
    )
    assert sorted(tuple(row.values()) for row in missing_heroes) == [
        ("11", "2", "deck_names_several_heroes"),
        ("12", "1", "deck_names_no_hero"),
        ("12", "2", "deck_not_stored"),
        ("13", "1", "no_deck"),
    ]


def test_output_is_readable_by_downstream_jobs_and_cleaning_is_idempotent(
    spark, cleaned, tmp_path
):
    data_dir, output_dir, _ = cleaned
    assert (
        spark.read.parquet(f"{output_dir}/match_log.parquet").dtypes
        == read_table(spark, data_dir, "match_log").dtypes
    )
    [zoe] = (
        players.player_stats(spark, str(output_dir))
        .filter("player ILIKE 'zo%'")
        .collect()
    )
    assert (zoe.player, zoe.wins, zoe.losses) == ("Zoë Ash", 2, 2)
    rerun_dir = write_tables(
        tmp_path, match_log=read_rows(str(output_dir), "match_log"), deck_lists=DECKS
    )
    assert archive_cleaning_job(spark, rerun_dir).filter("repaired").isEmpty()


def test_rerun_after_interruption_produces_same_output(
    spark, cleaned, tmp_path, monkeypatch
):
    def publish_or_raise(session, path, write):
        if path.endswith("match_log.parquet"):
            raise InterruptedError
        publish(session, path, write)

    data_dir, output_dir, result = cleaned
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tiltyard.plans.run.publish", publish_or_raise)
        archive_cleaning_job(spark, data_dir, tmp_path)
    assert_same_rows(archive_cleaning_job(spark, data_dir, tmp_path), result)
    assert_same_rows(
        read_table(spark, tmp_path, "match_log"),
        collect_rows(read_table(spark, output_dir, "match_log")),
    )


def test_rejects_input_dir_as_output_dir(spark, cleaned):
    data_dir, _, _ = cleaned
    with pytest.raises(ValueError, match="folder of its own"):
        archive_cleaning_job(spark, data_dir, f"file://{data_dir}/")
