"""Connected components and PageRank on the graph of players and their matches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.models.components import connected_components
from tiltyard.models.tiles import Tiles, pinned, summed, tiled
from tiltyard.operators.matches import BYE_PLAYER_NAME
from tiltyard.sinks.scratch import (
    release_materialized,
    materialize,
    materialize_and_measure,
)

DAMPING = 0.85
STEPS_PER_SWEEP = 13
RELATIVE_ERROR = 0.004


def find_communities(matches: DataFrame) -> DataFrame:
    """Return each ``player`` with their ``community`` (connected component of the match graph) and its size."""
    p1, p2 = (
        F.nullif(F.col(name), F.lit(BYE_PLAYER_NAME)) for name in ("p1_name", "p2_name")
    )
    # least and greatest skip nulls, so a bye becomes a self-loop.
    edges = matches.select(
        F.least(p1, p2).alias("a"), F.greatest(p1, p2).alias("b")
    ).filter("a IS NOT NULL")
    return connected_components(edges).toDF("player", "community", "community_size")


def compute_win_pagerank(rated_matches: DataFrame) -> DataFrame:
    """Return each player's ``wins`` and PageRank ``score`` in the graph with an edge from each loser to the winner.

    Unbeaten players are dangling nodes, whose score would be distributed uniformly, like the teleport term. Their
    contribution can therefore be omitted while iterating and restored by normalizing the scores to sum to 1.
    """
    # Each sweep contracts the error by at least this factor, so the change in a sweep bounds the remaining error.
    contraction = DAMPING**STEPS_PER_SWEEP
    with tiled(rated_matches, {"player": ("winner", "loser")}) as tiles:
        losses = tiles.names.groupBy("id").agg(
            F.expr("sort_array(collect_list(struct(offset, seconds))).seconds")
        )
        ranks = materialize(
            losses.toDF("id", "losses").selectExpr(
                "*", "array_repeat(1D, size(losses)) AS score"
            )
        )
        while True:
            with pinned(previous_ranks := ranks, "id") as initial_ranks:
                ranks, metrics = materialize_and_measure(
                    _run_sweep(tiles, initial_ranks),
                    change=F.expr("coalesce(max(change), 0)"),
                    total=F.expr("coalesce(sum(total), 1)"),
                )
            release_materialized(previous_ranks)
            if metrics["change"] * contraction / (1 - contraction) <= RELATIVE_ERROR:
                break
    players = tiles.by_name(ranks, "score").withColumnsRenamed(
        {"name": "player", "firsts": "wins"}
    )
    return players.select(
        "player", "wins", (F.col("score") / metrics["total"]).alias("score")
    )


def _run_sweep(tiles: Tiles, initial_ranks: DataFrame) -> DataFrame:
    """Run ``STEPS_PER_SWEEP`` iterations; return each chunk's ``score``, ``total`` and maximum relative ``change``."""
    ranks, score = initial_ranks, F.col("score")
    updated_score = F.transform(
        summed("received"), lambda received: 1 - DAMPING + DAMPING * received
    )
    for _ in range(STEPS_PER_SWEEP):
        per_loss = F.zip_with(
            score,
            "losses",
            lambda player_score, losses: player_score / F.greatest(losses, F.lit(1)),
        )
        contributions = tiles.add_up(
            ranks, per_loss, _propagate_scores, "received"
        ).drop("total")
        ranks = initial_ranks.join(contributions.hint("shuffle_hash"), "id")
        score = updated_score
    return (
        tiles.in_few_tasks(ranks)
        .withColumn("after", score)
        .selectExpr(
            "id",
            "losses",
            "after AS score",
            "array_max(zip_with(score, after, (old, new) -> abs(old / new - 1))) AS change",
            "aggregate(after, 0D, (total, new) -> total + new) AS total",
        )
    )


def _propagate_scores(
    _: np.ndarray, per_loss: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each match's contributions: the winner receives the loser's score per loss, and the loser zero."""
    zeros = np.zeros(per_loss.shape[1])
    return zeros, {"received": np.stack([per_loss[1], zeros])}
