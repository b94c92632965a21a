"""Tests that query plans minimize scans and split hot keys, and that skew handling does not change results."""

import re
from datetime import timedelta
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_matrix, assert_same_rows, collect_rows, run_sql
from tests.support.tables import START_TIME
from tiltyard.cli import discover_jobs
from tiltyard.models import glicko
from tiltyard.operators import matrices, ranking, rounds, skew
from tiltyard.plans.archive import heroes, players, sql, tournaments
from tiltyard.sinks.formats import write_csv
from tiltyard.sinks.scratch import materialize, materialize_and_measure
from tiltyard.sources.tables import read_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )


def test_hero_stats_scans_match_log_once_with_column_pruning(spark, awkward):
    stats_df = heroes.hero_stats(spark, awkward)
    stats_df.collect()
    final_plan = get_executed_plan(stats_df).partition("== Initial Plan ==")[0]
    [columns] = re.findall(r"FileScan parquet \[(.*?)\]", final_plan)
    assert sorted(re.findall(r"(\w+)#", columns)) == [
        "p1_hero",
        "p1_name",
        "p2_hero",
        "p2_name",
        "winner",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, awkward):
    assert "TakeOrderedAndProject" in get_executed_plan(
        players.top_players(spark, awkward)
    )
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_executed_plan(tournaments.top_players_by_tournament(spark, awkward)),
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_html_is_read_and_parsed_once_and_never_broadcast(
    spark, awkward, monkeypatch, is_small
):
    monkeypatch.setattr(
        "tiltyard.operators.pages.leaves_cores_idle", lambda _: is_small
    )
    plan = get_executed_plan(
        rounds.matches(
            rounds.extract_result_rows(read_table(spark, awkward, "round_pages"), "")
        )
    )
    assert (
        plan.count("MapInArrow")
        == len(re.findall(r"FileScan parquet \[[^\]]*html", plan))
        == 1
    )
    assert "Broadcast" not in plan


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings):
    partition_size_keys = (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings(
        NO_BROADCAST_CONF
        | dict.fromkeys(partition_size_keys, "64k")
        | {"spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = make_skewed_df(spark, 30_000)
    joined_df = skew.join_skewed_lookup(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, settings):
    settings(NO_BROADCAST_CONF)
    skewed_df = make_skewed_df(spark, 3_000)
    other_df = spark.range(40).selectExpr("id % 20 AS key", "id AS other")
    hot_keys = skew.HotKeys.of(skewed_df, ["key"], rows_per_shard=100)
    joined_df = hot_keys.join(skewed_df, other_df)
    assert list(hot_keys.shards.values()) == [10]
    assert_same_rows(joined_df, collect_rows(skewed_df.join(other_df, "key")))
    assert (
        len(set(joined_df.filter("key = 0").select(F.spark_partition_id()).collect()))
        > 1
    )


@pytest.mark.parametrize("strictly_earlier", [True, False])
def test_with_history_matches_brute_force_for_hot_and_regular_keys(
    spark, strictly_earlier
):
    rng = Random(1)
    rows = [
        (
            rng.choice("aaabc"),
            START_TIME + timedelta(minutes=20 * rng.randrange(12)),
            number,
        )
        for number in range(90)
    ]
    expected = []
    for key, event_time, number in rows:
        upper_bound = (
            (key, event_time) if strictly_earlier else (key, event_time, number)
        )
        preceding = [row[2] for row in sorted(rows) if (key,) < row < upper_bound]
        expected.append(
            {
                "key": key,
                "at": event_time,
                "number": number,
                "total": sum(preceding),
                "last": next(reversed(preceding), None),
            }
        )

    df = spark.createDataFrame(rows, "key string, at timestamp, number int")
    hot_keys = skew.HotKeys.of(df, ["key"], rows_per_shard=30)

    assert len(hot_keys.shards) == 1
    assert_same_rows(
        skew.with_history(
            df,
            hot_keys,
            "at",
            ["number"],
            {"last": "number"},
            {"total": "number"},
            strictly_earlier,
        ),
        expected,
    )


@pytest.mark.parametrize("strictly_earlier", [True, False])
def test_hot_key_is_split_with_only_two_distinct_timestamps(
    spark, monkeypatch, strictly_earlier
):
    midnight_expr = "timestamp_seconds(id div 3000 * 86400) AS at"
    df = spark.range(4_000).selectExpr("'hot' AS key", midnight_expr, "id", "1 AS one")
    materialized_dfs = []
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda input_df: materialized_dfs.append(materialize(input_df))
        or materialized_dfs[-1],
    )
    hot_keys = skew.HotKeys.of(df, ["key"], rows_per_shard=100)

    history_df = skew.with_history(
        df, hot_keys, "at", ["id"], {}, {"before": "one"}, strictly_earlier
    )

    expected = [0] * 3_000 + [3_000] * 1_000 if strictly_earlier else list(range(4_000))
    assert [row.before for row in history_df.orderBy("id").collect()] == expected
    [ranged_df] = (
        candidate_df
        for candidate_df in materialized_dfs
        if "_range" in candidate_df.columns
    )
    assert ranged_df.groupBy("_range").count().agg(F.max("count")).first()[0] < 1_500


@pytest.mark.parametrize(
    "name",
    [
        "opponent_scouting",
        "result_change_history",
        "tournament_aggregate_job",
        "player_win_graph_rank",
        "player_name_variants",
        "archive_cleaning_job",
    ],
)
def test_results_are_unchanged_with_forced_hot_keys_and_broadcast_disabled(
    spark, awkward, settings, monkeypatch, name
):
    baseline_rows = collect_rows(discover_jobs()[name](spark, awkward))
    find_hot_keys = skew.HotKeys.of
    monkeypatch.setattr(
        skew.HotKeys, "of", lambda df, key, *_: find_hot_keys(df, key, rows_per_shard=1)
    )
    settings(NO_BROADCAST_CONF)
    assert_same_rows(discover_jobs()[name](spark, awkward), baseline_rows)


def test_single_rating_month_spans_multiple_partitions(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_counts = []

    def materialize_spy(df, **options):
        materialized_df = materialize(df, **options)
        partition_counts.append(
            materialized_df.filter("month = DATE '1970-01-01'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        return materialized_df

    monkeypatch.setattr(glicko, "materialize", materialize_spy)
    matches_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "sha1(string(id)) AS winner",
        "sha1(string(-id - 1)) AS loser",
        "timestamp_seconds(id) AS played_at",
    )
    assert glicko.rating_history(matches_df).count() == 200
    assert len(partition_counts) == 2 and min(partition_counts) > 1


def test_standings_match_sql_with_broadcast_disabled(spark, awkward, settings):
    settings(NO_BROADCAST_CONF)
    assert_same_rows(
        tournaments.tournament_standings(spark, awkward),
        run_sql(awkward, sql.TOURNAMENT_STANDINGS),
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_global_row_number(
        spark.range(100).selectExpr("id * 37 % 100 AS key"), ["key"], "number"
    )
    assert dict(numbered_df.collect()) == {key: key + 1 for key in range(100)}


def test_densify_matrix_returns_all_cells_across_column_blocks(spark):
    cells_df = spark.createDataFrame(
        [(f"r{n % 3}", f"c{n}", n) for n in range(7)],
        "row string, column string, value int",
    )
    dense_cells = matrices.densify_matrix(
        cells_df, "row", "column", strip_width=2
    ).collect()
    assert sorted(map(tuple, dense_cells)) == [
        (f"r{r}", f"c{n}", n if n % 3 == r else None)
        for r, n in product(range(3), range(7))
    ]


def test_pivot_keeps_wide_format_with_over_1000_heroes(spark, tmp_path):
    cells_df = spark.range(1_001).selectExpr(
        "'r' || id % 3 AS hero", "'c' || id AS opponent_hero", "id / 4 AS win_rate"
    )
    write_csv(
        matrices.pivot_by_hero(cells_df, ["hero"], "opponent_hero", "win_rate"),
        str(tmp_path / "matrix"),
    )
    assert_matrix(
        tmp_path / "matrix", collect_rows(cells_df), "hero", "opponent_hero", "win_rate"
    )


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(tmp_path, "failed").touch()
            raise OSError("the executor went away")

    materialized_df, metrics = materialize_and_measure(
        spark.range(100).mapInArrow(fail_first_attempt, "id long"), total=F.sum("id")
    )

    assert (
        (tmp_path / "failed").exists()
        and materialized_df.count() == 100
        and metrics == {"total": 4950}
    )
