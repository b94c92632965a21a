"""Test that stored tables and job outputs stay correct when a job is interrupted and rerun."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.compare import (
    assert_same_rows,
    read_csv_folder,
    read_lines,
    collect_rows,
    run_sql,
)
from tests.support.tables import make_match, read_rows, write_tables
from tiltyard.plans.archive import corrections, heroes, results, sql
from tiltyard.plans.crawl import reports
from tiltyard.plans.run import JobRun, OutputFolderInUse
from tiltyard.sinks import filesystem
from tiltyard.sinks.filesystem import publish
from tiltyard.sinks.formats import read_csv, write_csv
from tiltyard.sinks.keyed_table import KeyedTable
from tiltyard.sinks.scratch import (
    release_materialized,
    materialize,
    materialize_result,
    get_checkpoint_dir,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_interrupted_job_keeps_completed_outputs_and_resumes_without_duplicates(
    spark, awkward, tmp_path, monkeypatch
):
    def publish_or_fail(session, path, write):
        def write_and_fail(staging_path):
            write(staging_path)
            raise InterruptedError

        publish(
            session, path, write_and_fail if path.endswith("3_hero_stats") else write
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tiltyard.plans.run.publish", publish_or_fail)
        reports.tournament_results_job(spark, awkward, tmp_path)
    completed_files = sorted((tmp_path / "1_match_results").iterdir())
    assert not (tmp_path / "3_hero_stats").exists()

    hero_stats = collect_rows(reports.tournament_results_job(spark, awkward, tmp_path))

    assert sorted((tmp_path / "1_match_results").iterdir()) == completed_files
    assert len(read_csv_folder(tmp_path / "3_hero_stats")) == len(hero_stats) > 0


def test_output_folder_rejects_changed_input_or_settings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", match_log=[make_match(1)])
    output_dir = tmp_path / "output"
    results.match_results(spark, data_dir, output_dir)
    with pytest.raises(OutputFolderInUse, match="other settings"):
        JobRun(spark, "match_results", data_dir, output_dir, site="elsewhere")
    write_tables(tmp_path / "tables", match_log=[make_match(1), make_match(2)])
    with pytest.raises(OutputFolderInUse, match="other match_log"):
        results.match_results(spark, data_dir, output_dir)
    assert len(read_csv_folder(output_dir / "match_results")) == 1


def test_output_folder_is_reusable_after_run_without_writes(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="min_matches"):
        heroes.matchup_matrix(spark, awkward, tmp_path, min_matches=0)
    assert not heroes.matchup_matrix(spark, awkward, tmp_path, min_matches=1).isEmpty()


def test_rerun_does_not_recompute_stored_result(spark, awkward, tmp_path):
    models = [spark.range(3)]
    for _ in range(2):
        with JobRun(spark, "training", awkward, tmp_path) as run:
            assert run.store_result("model", models.pop).count() == 3


@pytest.mark.parametrize("file_bytes", [1_000, 1_000_000])
def test_keyed_table_matches_dict_across_replays_and_compactions(
    spark, tmp_path, file_bytes
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        file_bytes,
        compact_after=3,
    )
    expected, rng = {}, Random(1)
    assert table.read().isEmpty()
    for version in range(5):
        changes = {
            key: rng.choice([f"v{version}", None]) for key in rng.sample(range(9), 4)
        }
        table.upsert(version, spark.createDataFrame(changes.items(), KEY_VALUE_SCHEMA))
        table.upsert(
            version, spark.createDataFrame([(0, "replayed")], KEY_VALUE_SCHEMA)
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert dict(table.changes(version).collect()) == changes
    assert (
        dict(KeyedTable.open(spark, str(tmp_path), ["key"]).read().collect())
        == expected
    )
    lookup_keys_df = spark.createDataFrame(
        [(key, None) for key in (1, 1, 2, 99)], KEY_VALUE_SCHEMA
    )
    assert dict(table.read(lookup_keys_df).collect()) == {
        key: expected[key] for key in expected.keys() & {1, 2}
    }
    assert [folder.parent.name for folder in tmp_path.glob("*/snapshot")] == [
        "0000000003-0-snapshot"
    ]


def make_key_value_df(spark, label, *range_args):
    return spark.range(*range_args).selectExpr(
        "int(id) AS key", f"'{label}' || sha1(string(id)) AS value"
    )


def test_batch_of_contiguous_keys_reads_and_writes_few_files(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        file_bytes=130_000,
    )
    table.upsert(0, make_key_value_df(spark, "a", 200_000))
    table.upsert(1, make_key_value_df(spark, "b", 150_000, 150_300))
    batch_df = make_key_value_df(spark, "c", 70_000, 70_300)
    calls = []
    original_locate = filesystem.locate
    assert len(list(tmp_path.glob("*0-0-changes/changes/*.parquet"))) >= 64
    assert len(table.read(batch_df).inputFiles()) <= 2
    assert (
        table.read(make_key_value_df(spark, "new", 200_000, 200_300)).inputFiles() == []
    )

    monkeypatch.setattr(
        filesystem,
        "locate",
        lambda session, path: calls.append(path) or original_locate(session, path),
    )
    table.upsert(2, table.newer(batch_df, ["value"]))

    assert len(calls) < 10 and len(table.changes(2).inputFiles()) == 1
    label_counts_df = table.read().groupBy(F.substring("value", 1, 1)).count()
    assert dict(label_counts_df.collect()) == {"a": 199_400, "b": 300, "c": 300}


def test_composite_keys_are_found_at_file_boundaries(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).selectExpr(
        "elt(int(id % 3) + 1, 'Zoë', '', '😀') AS name", "int(id) AS round"
    )
    table = KeyedTable(spark, str(tmp_path), df.columns, df.schema, file_bytes=2_000)
    table.upsert(0, df)
    manifest_df = spark.read.parquet(*map(str, tmp_path.glob("*/manifest")))
    assert manifest_df.count() > 5
    for bounds_df in (manifest_df.select("first.*"), manifest_df.select("last.*")):
        assert_same_rows(table.read(bounds_df), collect_rows(bounds_df))


def test_large_version_is_compacted_only_when_changes_reach_its_size(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        compact_after=2,
    )
    for version, num_rows in enumerate((2_000, 10, 20, 3_000, 5)):
        table.upsert(version, make_key_value_df(spark, version, num_rows))

    assert [folder.name[9:] for folder in sorted(tmp_path.iterdir())] == [
        "0-0-changes",
        "1-1-changes",
        "2-1-snapshot",
        "3-1-snapshot",
        "4-0-snapshot",
    ]
    assert [value[0] for _, value in sorted(table.read().collect())] == ["4"] * 5 + [
        "3"
    ] * 2_995
    assert table.changes(2).count() == 20


def test_keyed_table_stays_readable_when_upsert_fails(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    df = spark.range(4).selectExpr("CAST(id AS INT) AS key", "'old' AS value")
    table.upsert(0, df)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            1,
            df.withColumn(
                "value",
                F.when(F.col("key") == 3, F.raise_error(F.lit("lost"))).otherwise(
                    "new"
                ),
            ),
        )
    assert table.next_version() == 1
    assert_same_rows(table.read(), collect_rows(df))


def test_rescrape_upsert_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    match_log = read_rows(awkward, "match_log")
    rescrapes = read_rows(awkward, "match_rescrapes")
    corrections.match_upsert(
        spark,
        write_tables(
            tmp_path / "late", match_log=match_log, match_rescrapes=rescrapes[70:]
        ),
        tmp_path / "output",
    )
    assert_same_rows(
        corrections.match_upsert(spark, awkward, tmp_path / "output"),
        run_sql(awkward, sql.MATCH_UPSERT),
    )


@pytest.mark.parametrize(
    "job", [corrections.match_upsert, corrections.incremental_matchups]
)
def test_new_log_rows_merge_into_existing_output_after_interruption(
    spark, awkward, tmp_path, monkeypatch, job
):
    match_log = read_rows(awkward, "match_log")
    rescrapes = read_rows(awkward, "match_rescrapes")
    job(
        spark,
        write_tables(tmp_path, match_log=match_log[::2], match_rescrapes=rescrapes[:1]),
        tmp_path / "output",
    )
    data_dir = write_tables(tmp_path, match_log=match_log, match_rescrapes=rescrapes)
    allowed_upserts = [KeyedTable.upsert]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(KeyedTable, "upsert", lambda *args: allowed_upserts.pop()(*args))
        job(spark, data_dir, tmp_path / "output")
    assert_same_rows(
        job(spark, data_dir, tmp_path / "output"),
        run_sql(awkward, getattr(sql, job.__name__.upper())),
    )


def test_counters_recover_from_failure_between_ledger_and_counter_writes(
    spark, awkward, tmp_path, monkeypatch
):
    original_replace = KeyedTable.replace

    def replace_or_fail(table, version, df):
        if version == 1:
            raise InterruptedError
        original_replace(table, version, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", replace_or_fail)
        corrections.incremental_matchups(spark, awkward, tmp_path, batches=2)
    counters_df = corrections.incremental_matchups(spark, awkward, tmp_path, batches=1)
    assert_same_rows(counters_df, run_sql(awkward, sql.INCREMENTAL_MATCHUPS))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = list(
        enumerate(
            [
                " padded ",
                'a "quoted", word',
                "back\\slash\\",
                "two\nlines",
                "#hash",
                "None",
                "ゾルヴァ😀",
                None,
            ]
        )
    )
    write_csv(
        spark.createDataFrame(rows, KEY_VALUE_SCHEMA).select("value", "key"),
        str(tmp_path / "csv"),
    )
    assert (
        sorted(
            (int(key), value)
            for value, key in read_csv(spark, str(tmp_path / "csv")).collect()
        )
        == rows
    )


def test_empty_hero_is_written_as_empty_csv_field(spark, tmp_path):
    write_csv(
        spark.createDataFrame([("", 7)], "hero string, losses int").coalesce(1),
        str(tmp_path / "csv"),
    )
    assert read_lines(tmp_path / "csv", "csv") == ["hero,losses", ",7"]


def test_materialize_result_releases_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def double_ids(df):
        intermediate_files.extend((materialized_df := materialize(df)).inputFiles())
        return materialized_df.selectExpr("2 * id AS id")

    result_df = materialize_result(
        spark, lambda: double_ids(materialize_result(spark, double_ids, existing_df))
    )

    assert (
        sorted(row.id for row in result_df.collect()) == [0, 4, 8]
        and existing_df.count() == 3
    )
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_materialized_accepts_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    folder = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    with pytest.raises(ValueError, match="returned by materialize"):
        release_materialized(spark.read.parquet(str(folder)))
    assert folder.exists()
    release_materialized(materialized_df)
    assert not folder.exists() and folder.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
