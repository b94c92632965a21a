"""Player ratings, match outcome predictions and hero recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import DEFAULT_HOLDOUT_START, utc_midnight
from tiltyard.models import glicko, player_graph, recommendations, strength
from tiltyard.operators import matches as m
from tiltyard.plans.run import JobRun
from tiltyard.sources.tables import read_table


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into communities within which results are comparable."""
    return player_graph.find_communities(read_table(spark, data_dir, "match_log"))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all players on a common scale, adjusted for opponent strength."""
    return strength.player_strength(
        m.get_rated_matches(read_table(spark, data_dir, "match_log"))
    )


def player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every player's monthly Glicko rating and rating deviation."""
    return glicko.rating_history(
        m.get_rated_matches(read_table(spark, data_dir, "match_log"), "played_at")
    )


def player_win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the win graph, so that wins over high-scoring players count for more."""
    return player_graph.compute_win_pagerank(
        m.get_rated_matches(read_table(spark, data_dir, "match_log"))
    )


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train on matches before ``holdout_start`` and predict the winners of matches on or after that date.

    Stores the ``model`` as a table of weights, scores with the stored table and reports the holdout loss.
    """
    with JobRun(
        spark, "match_outcome_model", data_dir, output_dir, holdout_start=holdout_start
    ) as run:
        match_log = run.read("match_log")
        is_training = F.col("played_at") < utc_midnight(holdout_start)
        model = run.store_result(
            "model",
            strength.train_outcome_model,
            m.get_rated_matches(match_log.filter(is_training), *m.HERO_COLUMNS),
        )
        scored_df = strength.predict_outcomes(
            m.get_rated_matches(match_log.filter(~is_training), *m.HERO_COLUMNS), model
        )
        predictions = run.store(
            "predictions",
            scored_df.selectExpr(
                "match_id", "winner = p1_name AS p1_won", "p1_win_probability"
            ),
        )
        run.export("reports/holdout_loss", strength.prediction_quality(predictions))
    return predictions


def hero_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    count: int = 3,
) -> DataFrame:
    """Recommend new heroes for each player, based on all players' hero choices before ``holdout_start``.

    Reports the holdout hit rate of the recommendations alongside a popularity baseline.
    """
    with JobRun(
        spark,
        "hero_recommendations",
        data_dir,
        output_dir,
        holdout_start=holdout_start,
        count=count,
    ) as run:
        player_rows = m.explode_sides(
            run.read("match_log").filter("played_at IS NOT NULL")
        )
        valid_rows = player_rows.filter(
            (F.col("player") != m.BYE_PLAYER_NAME) & (F.col("hero") != m.UNKNOWN_HERO)
        )
        is_training = (F.col("played_at") < utc_midnight(holdout_start)).alias(
            "is_training"
        )
        interactions = run.store(
            "steps/choices", valid_rows.select("player", "hero", is_training).distinct()
        )
        train_df, holdout_df = (
            interactions.filter(condition).drop("is_training")
            for condition in ("is_training", "NOT is_training")
        )
        recommendations_df = recommendations.recommend_heroes(train_df, count)
        run.export(
            "reports/hit_rates",
            recommendations.hit_rates(recommendations_df, train_df, holdout_df),
        )
    return recommendations_df.filter(F.col("method") == recommendations.MODEL).drop(
        "method"
    )
