"""Recommend new heroes to players with item-based collaborative filtering.

The public functions take ``player_heroes``: the distinct pairs of a ``player`` and a ``hero`` they have used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators.matrices import densify_matrix
from tiltyard.operators.ranking import top_n_per_group
from tiltyard.operators.skew import repartition_for_explode, join_skewed_lookup
from tiltyard.sinks.scratch import materialize_and_measure

# Pseudo-count that smooths each hero's affinities toward overall popularity, which stabilizes rarely played heroes.
PRIOR_PLAYERS = 20
MODEL = "affinity"
BASELINE = "popularity"


def recommend_heroes(player_heroes: DataFrame, top_n: int) -> DataFrame:
    """Return each player's top unused heroes with their ``place``, for each ``method``: the model and the baseline.

    The model sums, over the player's heroes, the fraction of that hero's players who also play the
    candidate. Players with the same heroes get the same recommendations, so each hero set is scored only once.
    """
    players = player_heroes.groupBy("player").agg(
        F.sort_array(F.collect_list("hero")).alias("heroes")
    )
    players = players.withColumn("repertoire", F.to_json("heroes"))
    players, metrics = materialize_and_measure(players, count=F.count("*"))
    hero_sets = repartition_for_explode(
        players.groupBy("repertoire", "heroes").count(), "repertoire"
    )
    hero_usage = hero_sets.withColumn("used", F.explode("heroes"))
    scores = (
        join_skewed_lookup(
            hero_usage, _compute_affinities(hero_usage, metrics["count"]), "used"
        )
        .filter(~F.array_contains("heroes", F.col("hero")))
        .groupBy("repertoire", "hero")
        .agg(
            F.round(F.sum("affinity"), 9).alias(MODEL),
            F.max("players").cast("double").alias(BASELINE),
        )
        .unpivot(["repertoire", "hero"], [MODEL, BASELINE], "method", "score")
    )
    recommendations = top_n_per_group(
        scores, top_n, [F.desc("score"), F.asc("hero")], by=["repertoire", "method"]
    )
    return join_skewed_lookup(players, recommendations, "repertoire").select(
        "method", "player", "place", "hero"
    )


def hit_rates(
    recommendations: DataFrame, player_heroes: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return the hit rate per method: of known players who later adopted a new hero, how many chose a recommended one."""
    adoptions = holdout.join(player_heroes, ["player", "hero"], "left_anti").join(
        player_heroes, "player", "left_semi"
    )
    per_method = adoptions.withColumn("method", F.explode(F.lit([MODEL, BASELINE])))
    joined = per_method.join(recommendations, ["method", "player", "hero"], "left")
    player_hits = joined.groupBy("method", "player").agg(
        (F.count("place") > 0).cast("int").alias("hit")
    )
    return player_hits.groupBy("method").agg(
        F.count("*").alias("players"),
        F.sum("hit").alias("hits"),
        F.avg("hit").alias("hit_rate"),
    )


def _compute_affinities(hero_usage: DataFrame, player_count: int) -> DataFrame:
    """Return the smoothed P(``hero`` | ``used``) as ``affinity`` for each hero pair, with the ``players`` of ``hero``."""
    shared_players = F.sum("count").alias("both")
    cooccurrences = (
        hero_usage.withColumn("hero", F.explode("heroes"))
        .groupBy("used", "hero")
        .agg(shared_players)
    )
    matrix = densify_matrix(cooccurrences, "used", "hero").fillna(0, ["both"])
    popularity = matrix.filter("used = hero").select(
        "hero", F.col("both").alias("players")
    )
    counts = matrix.join(popularity, "hero").join(
        popularity.toDF("used", "users"), "used"
    )
    prior = PRIOR_PLAYERS * F.col("players") / player_count
    return counts.withColumn(
        "affinity", (F.col("both") + prior) / (F.col("users") + PRIOR_PLAYERS)
    )
