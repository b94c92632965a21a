"""Glicko ratings (Glickman, 1999), with calendar months as rating periods.

Each month depends on the previous one, so months are processed sequentially. Within a month all players are updated
at once: matches are joined to both players' ratings and aggregated per player. Ratings are partitioned
by the quarter in which the player next plays, so each month reads only that quarter's partition.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.functions.dates import utc_month
from tiltyard.sinks.filesystem import make_folder
from tiltyard.sinks.scratch import release_materialized, materialize, make_scratch_path

INITIAL_RATING = 1500.0
INITIAL_DEVIATION = 350.0
VARIANCE_PER_MONTH = 900.0
Q = math.log(10) / 400

_RATINGS = "player string, month date, next_month date, match_count bigint, rating double, variance double"

# least() skips nulls, so a player without a previous rating starts with the initial deviation.
_RATE_MONTH = f"""
    WITH started AS (
        SELECT winner, loser,
               coalesce(won.rating, {INITIAL_RATING}D) AS winner_rating,
               coalesce(lost.rating, {INITIAL_RATING}D) AS loser_rating,
               least(won.variance + {VARIANCE_PER_MONTH}D * months_between(won.next_month, won.month),
                     {INITIAL_DEVIATION**2}D) AS winner_variance,
               least(lost.variance + {VARIANCE_PER_MONTH}D * months_between(lost.next_month, lost.month),
                     {INITIAL_DEVIATION**2}D) AS loser_variance
        FROM {{games}}
        LEFT JOIN {{ratings}} AS won ON won.player = winner
        LEFT JOIN {{ratings}} AS lost ON lost.player = loser),
    sides AS (
        SELECT stack(2,
                     winner, 1, winner_rating, winner_variance, loser_rating, loser_variance,
                     loser, 0, loser_rating, loser_variance, winner_rating, winner_variance
               ) AS (player, score, rating, variance, opponent_rating, opponent_variance)
        FROM started),
    weighed AS (SELECT *, 1 / sqrt(1 + {3 * (Q / math.pi) ** 2}D * opponent_variance) AS g FROM sides),
    foreseen AS (SELECT *, 1 / (1 + exp({Q}D * g * (opponent_rating - rating))) AS expected FROM weighed),
    summed AS (
        SELECT player, count(*) AS match_count, max(rating) AS rating, sum(g * (score - expected)) AS surprise,
               1 / (1 / max(variance) + {Q * Q}D * sum(g * g * expected * (1 - expected))) AS variance
        FROM foreseen GROUP BY player)
    SELECT player, month, next_month, match_count, rating + {Q}D * variance * surprise AS rating, variance
    FROM summed JOIN {{players}} USING (player)"""


def rating_history(rated_matches: DataFrame) -> DataFrame:
    """Return each player's ``match_count``, ``rating`` and ``deviation`` after each month in which they played."""
    spark = rated_matches.sparkSession
    dated_matches = rated_matches.filter("played_at IS NOT NULL").select(
        "winner", "loser", utc_month(F.col("played_at")).alias("month")
    )
    # Every task writes its own file per month. If a month were coalesced into one file, a single task would rate it.
    games = materialize(dated_matches, partition_by="month")
    player_months = games.select(
        F.explode(F.array("winner", "loser")).alias("player"), "month"
    ).distinct()
    player_months = player_months.withColumn(
        "next_month",
        F.lead("month").over(Window.partitionBy("player").orderBy("month")),
    )
    players = materialize(player_months, partition_by="month")

    ratings_path = make_scratch_path(spark, "ratings")
    make_folder(spark, ratings_path)
    for (month,) in sorted(players.select("month").distinct().collect()):
        make_folder(
            spark,
            partition_path := f"{ratings_path}/due={month.replace(month=month.month - (month.month - 1) % 3)}",
        )
        spark.sql(
            _RATE_MONTH,
            games=games.filter(f"month = DATE '{month}'"),
            players=players.filter(f"month = DATE '{month}'"),
            ratings=spark.read.schema(_RATINGS)
            .parquet(partition_path)
            .filter(f"next_month = DATE '{month}'"),
        ).withColumn("due", F.trunc("next_month", "quarter")).write.parquet(
            ratings_path, mode="append", partitionBy="due"
        )
    release_materialized(games, players)
    history = spark.read.schema(_RATINGS).parquet(
        ratings_path, recursiveFileLookup=True
    )
    return history.selectExpr(
        "player", "month", "match_count", "rating", "sqrt(variance) AS deviation"
    )
