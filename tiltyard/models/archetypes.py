"""Cluster each hero's decks into archetypes with k-means over cards, processing all heroes at once.

Centroids are tables of card counts, and Lloyd iterations are joins and aggregations over all decks, so a popular
hero's decks are never collected into one partition. Initial centroids are also sampled from the full dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.cards import deck_fingerprint
from tiltyard.operators.ranking import collect_ranked_names, top_n_per_group
from tiltyard.operators.skew import join_large_payload, join_skewed_lookup
from tiltyard.sinks.scratch import (
    release_materialized,
    materialize,
    materialize_and_measure,
)

MAX_ARCHETYPES = 3
TYPICAL_CARDS = 10
# Stop when an iteration reduces inertia (the sum of squared distances) by less than this fraction.
MIN_IMPROVEMENT = 0.005

# Exponent on a build's distance (the number of differing cards) when weighting it as a candidate initial centroid.
SEED_POWER = 3


def cluster(decks: DataFrame) -> DataFrame:
    """Add ``archetype`` to rows of ``hero``, ``decklist_url`` and sorted ``cards``. Identical builds get the same one."""
    decks = materialize(decks.withColumn("digest", deck_fingerprint(F.col("cards"))))
    distinct_builds = decks.groupBy("hero", "digest", "cards").agg(
        F.count("*").alias("copies")
    )
    builds = materialize(
        distinct_builds.withColumn("build", F.monotonically_increasing_id())
    )
    members = _init_centroids(builds)
    prev_inertia = float("inf")
    prev_assignments = []
    while True:
        assignments, metrics = materialize_and_measure(
            _assign_nearest_centroids(builds, members),
            scatter=F.expr("coalesce(sum(copies * distance), 0)"),
        )
        release_materialized(*prev_assignments)
        prev_assignments = [assignments]
        members = join_large_payload(
            assignments.select("build", "archetype"), builds, "build"
        )
        if metrics["scatter"] >= prev_inertia * (1 - MIN_IMPROVEMENT):
            return join_large_payload(
                members.select("hero", "digest", "archetype"), decks, ["hero", "digest"]
            ).drop("digest")
        prev_inertia = metrics["scatter"]


def summarize_archetypes(clustered: DataFrame) -> DataFrame:
    """Return each archetype's number of ``decks`` and its ``typical_cards``.

    Typical cards are those whose inclusion rate in the archetype most exceeds their rate across all the hero's decks.
    """
    group_cols = ["hero", "archetype"]
    deck_cards = clustered.select(
        *group_cols, F.posexplode("cards").alias("position", "card")
    )
    card_counts = deck_cards.groupBy(*group_cols, "card").agg(
        F.count("*").alias("holding"),
        F.count_if(F.col("position") == 0).alias("decks_begun"),
    )
    card_shares = card_counts.selectExpr(
        "*",
        "sum(decks_begun) OVER (PARTITION BY hero, archetype) AS decks",
        "sum(holding) OVER (PARTITION BY hero, card) / sum(decks_begun) OVER (PARTITION BY hero) AS hero_share",
    )
    lift = F.col("holding") / F.col("decks") - F.col("hero_share")
    top_cards = top_n_per_group(
        card_shares,
        TYPICAL_CARDS,
        [lift.desc(), F.desc("holding"), F.asc("card")],
        by=group_cols,
    )
    return collect_ranked_names(
        top_cards, "card", [*group_cols, "decks"], "typical_cards"
    )


def _assign_nearest_centroids(builds: DataFrame, members: DataFrame) -> DataFrame:
    """Compute centroids from ``members`` and return each build's nearest ``archetype`` and squared ``distance``.

    For a cluster of n decks, c of which contain a given card, the distance is
    size + sum(c * c) / n**2 - 2 * sum(c over the build's cards) / n.
    """
    cluster_ids = range(MAX_ARCHETYPES)
    card_counts = (
        members.select(
            "hero",
            "archetype",
            "copies",
            F.posexplode("cards").alias("position", "card"),
        )
        .groupBy("hero", "card")
        .agg(
            *[
                F.expr(f"sum(IF(archetype = {k}, copies, 0)) AS holding_{k}")
                for k in cluster_ids
            ],
            *[
                F.expr(
                    f"sum(IF(archetype = {k} AND position = 0, copies, NULL)) AS decks_{k}"
                )
                for k in cluster_ids
            ],
        )
    )
    centroids = card_counts.selectExpr(
        "hero",
        "card",
        *[f"holding_{k}" for k in cluster_ids],
        *[f"sum(decks_{k}) OVER (PARTITION BY hero) AS decks_{k}" for k in cluster_ids],
        *[
            f"sum(pow(holding_{k}, 2)) OVER (PARTITION BY hero) AS norm_{k}"
            for k in cluster_ids
        ],
    )
    candidate_exprs = [
        f"named_struct('distance', count(*) + (max(norm_{k}) / max(decks_{k}) - 2 * sum(holding_{k})) / max(decks_{k}),"
        f" 'archetype', {k})"
        for k in cluster_ids
    ]
    build_cards = builds.select(
        "build", "copies", "hero", F.explode("cards").alias("card")
    )
    # A build that shares no cards with any initial centroid has no candidates and defaults to archetype 0.
    return (
        join_skewed_lookup(build_cards, centroids, ["hero", "card"], "left")
        .groupBy("build", "copies")
        .agg(
            F.expr(f"array({', '.join(candidate_exprs)}) AS options"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "best",
            F.expr("array_min(filter(options, option -> option.distance IS NOT NULL))"),
        )
        .selectExpr(
            "build",
            "copies",
            "coalesce(best.archetype, 0) AS archetype",
            "greatest(coalesce(best.distance, 2 * size), 0) AS distance",
        )
    )


def _init_centroids(builds: DataFrame) -> DataFrame:
    """Select up to three builds per hero as initial centroids using k-means++.

    Builds are weighted by their copies and their distance to the nearest centroid selected so far. Weighted sampling
    takes the minimum of exponentially distributed keys, which allows partial aggregation within each task.
    """
    centroids = None
    for archetype in range(MAX_ARCHETYPES):
        weighted = builds.withColumn("weight", F.col("copies"))
        if centroids is not None:
            distances_expr = "transform(drawn, other -> size(cards) + size(other) - 2 * size(array_intersect(cards, other)))"
            weighted = join_skewed_lookup(
                builds,
                centroids.groupBy("hero").agg(F.collect_list("cards").alias("drawn")),
                "hero",
            )
            weighted = weighted.withColumn(
                "weight",
                F.expr(f"copies * pow(array_min({distances_expr}), {SEED_POWER})"),
            )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("digest", F.lit(archetype)), 11) / 2.0**53
        )
        sampling_key = F.struct(-F.log1p(-uniform) / F.col("weight"), "digest")
        sampled = (
            weighted.filter("weight > 0")
            .groupBy("hero")
            .agg(F.min_by("cards", sampling_key).alias("cards"))
        )
        new_centroids = materialize(
            sampled.withColumns({"copies": F.lit(1), "archetype": F.lit(archetype)})
        )
        centroids = (
            new_centroids if centroids is None else centroids.union(new_centroids)
        )
    return centroids
