"""Hero performance and popularity metrics, over time and across tournaments.

Window functions here run on data already aggregated to one row per hero and month, or per hero pair.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.functions.dates import utc_midnight, utc_month, utc_quarter
from tiltyard.functions.rates import wilson_interval
from tiltyard.operators import matches as m
from tiltyard.operators import stats
from tiltyard.operators.matrices import COMPARISON_METRICS
from tiltyard.operators.ranking import top_n_per_group

# HyperLogLog sketches with 2**14 registers use at most 16 KB and have a relative error of about 0.8%.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000


def compute_win_rate_intervals(match_log: DataFrame, z: float) -> DataFrame:
    """Compute each hero's win rate and Wilson score interval, excluding byes, mirror matches and duplicates."""
    eligible_matches = m.exclude_mirrors(
        m.filter_known_heroes(m.without_byes(m.filter_decided(match_log)))
    )
    wins = F.col("wins")
    total = F.col("total_matches")
    lower, upper = wilson_interval(wins, total, z)
    records = stats.hero_stats(
        m.deduplicate_matches(eligible_matches, *m.NAME_COLUMNS, *m.HERO_COLUMNS)
    ).select("hero", wins, total)
    return records.withColumns(
        {"win_rate": 100.0 * wins / total, "lower_rate": lower, "upper_rate": upper}
    )


def compute_monthly_trend(match_log: DataFrame) -> DataFrame:
    """Compute each known hero's monthly results and field share, along with the previous month's share."""
    dated_sides = m.explode_sides(match_log.filter("played_at IS NOT NULL")).filter(
        F.col("hero") != m.UNKNOWN_HERO
    )
    monthly_stats = dated_sides.groupBy(
        utc_month(F.col("played_at")).alias("month"), "hero"
    ).agg(F.count("*").alias("appearances"), *stats.count_results())
    shares = monthly_stats.withColumn(
        "share",
        F.col("appearances") / F.sum("appearances").over(Window.partitionBy("month")),
    )
    hero_window = Window.partitionBy("hero").orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(hero_window), 1) == F.col(
        "month"
    )
    return shares.withColumn(
        "previous_share",
        F.when(is_consecutive_month, F.lag("share").over(hero_window)).otherwise(0.0),
    )


def compute_expected_win_rates(match_log: DataFrame, since: date) -> DataFrame:
    """Compute each hero's field share since the given date, and its expected win rate against that field.

    Hero pairs with no decided match are treated as even. The expected rate is therefore 50% plus the
    weighted edges of the observed matchups, which avoids a cross join of all heroes.
    """
    recent_count = F.count_if(F.col("played_at") >= utc_midnight(since)).alias("recent")
    matchups = (
        m.explode_sides(m.filter_known_heroes(match_log))
        .groupBy(*stats.MATCHUP_KEY)
        .agg(recent_count, *stats.count_results())
    )
    opponent_weight = F.sum("recent").over(Window.partitionBy("opponent_hero"))
    edge = F.try_divide(F.col("wins"), F.col("wins") + F.col("losses")) - 0.5
    hero_totals = (
        matchups.withColumn("edge", opponent_weight * edge)
        .groupBy("hero")
        .agg(F.sum("recent").alias("recent"), F.sum("edge").alias("edge"))
        .withColumn("field", F.sum("recent").over(Window.partitionBy()))
    )
    return hero_totals.filter("field > 0 AND edge IS NOT NULL").selectExpr(
        "hero",
        "recent / field AS field_share",
        "50 + 100 * edge / field AS expected_win_rate",
    )


def get_top_heroes_by_metric(hero_stats: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` heroes for each comparison metric, ranked by their mean across tournaments."""
    means = hero_stats.groupBy("hero").agg(
        F.count("*").alias("tournaments"),
        *[F.avg(name).alias(name) for name in COMPARISON_METRICS],
    )
    metrics = means.unpivot(
        ["hero", "tournaments"], list(COMPARISON_METRICS), "metric", "mean_value"
    )
    # Round so that the ranking of equal means does not depend on floating-point summation order.
    top_heroes = top_n_per_group(
        metrics, count, [F.round("mean_value", 6).desc(), F.asc("hero")], by=["metric"]
    )
    return top_heroes.select("metric", "place", "hero", "tournaments", "mean_value")


def player_sketches(match_log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the distinct players per hero and quarter."""
    period = F.coalesce(utc_quarter(F.col("played_at")), F.lit("undated"))
    player_sides = m.explode_sides(match_log.withColumn("period", period)).filter(
        F.col("player") != m.BYE_PLAYER_NAME
    )
    # Hash the names first because the sketch ignores empty strings.
    return player_sides.groupBy("hero", "period").agg(
        F.hll_sketch_agg(F.xxhash64("player"), SKETCH_PRECISION).alias("sketch")
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``players`` per sketch, plus a rollup of each hero's sketches under the period ``all``."""
    merged_sketches = sketches.groupBy("hero", F.lit("all").alias("period")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(merged_sketches).select(
        "hero", "period", F.hll_sketch_estimate("sketch").alias("players")
    )


def compute_win_rate_quantiles(
    match_log: DataFrame, percentiles: Sequence[int], min_matches: int
) -> DataFrame:
    """Compute approximate win rate percentiles per hero, over players with at least ``min_matches`` on that hero."""
    records = stats.with_win_rate(
        stats.compute_player_hero_records(m.filter_decided(match_log))
    )
    eligible_records = records.filter(
        (F.col("player") != m.BYE_PLAYER_NAME) & (F.col("total_matches") >= min_matches)
    )
    quantile_arrays = eligible_records.groupBy("hero").agg(
        F.count("*").alias("players"),
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx(
            "win_rate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("win_rate"),
    )
    quantile_rows = quantile_arrays.select(
        "hero", "players", F.inline(F.arrays_zip("percentile", "win_rate"))
    )
    return quantile_rows.select("hero", "percentile", "players", "win_rate")
