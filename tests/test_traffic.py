"""Tests that model shuffle volume scales with players and decks, not with matches times iterations or with pairs."""

from random import Random

import pyarrow as pa
import pytest

from tests.support.tables import make_deck, make_match, write_tables
from tiltyard.cli import discover_jobs
from tiltyard.models import deck_similarity

NUM_MATCHES = 4000


def count_shuffled_rows(spark, job_name: str, data_dir: str) -> int:
    """Run a job and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group = f"{job_name} {data_dir}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        discover_jobs()[job_name](spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.mark.parametrize(
    "name",
    [
        "player_strength",
        "match_outcome_model",
        "player_win_graph_rank",
    ],
)
def test_matches_are_shuffled_for_initial_partitioning_not_per_iteration(
    spark, tmp_path, settings, name
):
    # Simulate a large archive: no broadcast joins, and far fewer matches per Arrow batch than there are players.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    rng = Random(1)
    pairs = [
        [f"P{player_id}" for player_id in rng.sample(range(1000), 2)]
        for _ in range(NUM_MATCHES)
    ]
    match_log = [
        make_match(match_id, *pair, pair[0], rng.choices("abc", k=2))
        for match_id, pair in enumerate(pairs)
    ]
    assert (
        NUM_MATCHES
        <= count_shuffled_rows(spark, name, write_tables(tmp_path, match_log=match_log))
        < 5 * NUM_MATCHES
    )


def test_similar_decks_avoids_shuffling_one_row_per_deck_and_band(spark, tmp_path):
    rng = Random(1)
    decks = [
        make_deck(f"deck/{deck_id}", rng.sample(range(500), 25))
        for deck_id in range(1000)
    ]
    data_dir = write_tables(tmp_path, deck_lists=decks)
    assert (
        len(decks)
        <= count_shuffled_rows(spark, "similar_decks", data_dir)
        < 8 * len(decks)
    )


def test_bin_over_pair_limit_defers_all_entries_of_unfinished_buckets(monkeypatch):
    monkeypatch.setattr(deck_similarity, "BIN_ENTRIES", 5)
    entries = {
        "bucket": [7] * 10 + [3, 3, 4],
        "number": list(range(13)),
        "size": [25] * 13,
    }
    entries["sketch"] = [0] * 10 + [1, -(2**63), 1]
    packed_table = pa.table({name: [values] for name, values in entries.items()})

    result_rows = {
        tuple(row.values())
        for row in deck_similarity._compare_in_buckets(
            packed_table, 1 / 9, 100
        ).to_pylist()
    }

    assert (10, 11, False) in result_rows
    assert {row for row in result_rows if row[2]} == {
        (deck_id, 7, True) for deck_id in range(10)
    }
