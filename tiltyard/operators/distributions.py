"""Compute chart data from a win rate table, grouped by the ``by`` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.operators.ranking import with_row_number
from tiltyard.operators.skew import repartition_for_explode

HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
MIN_BUBBLE_SIZE = 20.0
MAX_BUBBLE_SIZE = 200.0
BAND_SIZE = 10


def top_and_bottom(
    heroes: DataFrame,
    order: Sequence[Column],
    by: Sequence[str],
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Return the top and bottom rows of each group with their ``place`` and ``band``; a row can be in both bands."""
    ranked = with_row_number(heroes, order, by).withColumn(
        "places", F.count("*").over(Window.partitionBy(*by))
    )
    bands = F.array(
        F.when(F.col("place") <= band_size, "top"),
        F.when(F.col("place") > F.col("places") - band_size, "bottom"),
    )
    return (
        ranked.withColumn("band", F.explode(bands))
        .filter("band IS NOT NULL")
        .drop("places")
    )


def histogram(
    rates: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count win rates in equal-width bins from each group's minimum to its maximum, including empty bins.

    If all rates in a group are equal, the range is padded by 0.5 on each side.
    """
    padding = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    rate_counts = _count_distinct_rates(rates, by).withColumns(
        {"lo": F.col("lo") - padding, "hi": F.col("hi") + padding}
    )
    lo = F.col("lo")
    range_width = F.col("hi") - F.col("lo")
    bin_index = F.least(
        F.floor((F.col("win_rate") - lo) / range_width * bins), F.lit(bins - 1)
    )
    bin_counts = (
        rate_counts.withColumn("own_bin", bin_index)
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(*by, "lo", "hi", "bin")
        .agg(
            F.sum(
                F.when(F.col("bin") == F.col("own_bin"), F.col("count")).otherwise(0)
            ).alias("hero_count")
        )
    )
    start, end = (
        lo + (F.col("bin") + offset) * range_width / bins for offset in (0, 1)
    )
    return bin_counts.select(
        *by, "bin", start.alias("bin_start"), end.alias("bin_end"), "hero_count"
    )


def kernel_density(
    rates: DataFrame, by: Sequence[str], points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) at evenly spaced points over each group's rate range.

    Groups with fewer than two distinct rates are dropped.
    """
    group_window = Window.partitionBy(*by)
    rate = F.col("win_rate")
    count = F.col("count")
    n = F.col("n")
    rate_counts = _count_distinct_rates(rates, by).withColumns(
        {
            "n": F.sum(count).over(group_window),
            "mean": F.sum(count * rate).over(group_window)
            / F.sum(count).over(group_window),
        }
    )
    variance = F.sum(count * (rate - F.col("mean")) ** 2).over(group_window) / (n - 1)
    kernels = rate_counts.filter("lo < hi").withColumn(
        "bandwidth", F.sqrt(variance) * n ** (-1 / 5)
    )

    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    scaled_distance = (x - rate) / F.col("bandwidth")
    weighted_density = (
        count
        / n
        * F.exp(-0.5 * scaled_distance * scaled_distance)
        / (F.col("bandwidth") * math.sqrt(math.tau))
    )
    grid = repartition_for_explode(kernels, *by).withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return grid.groupBy(*by, "point").agg(
        F.max(x).alias("x"), F.sum(weighted_density).alias("density")
    )


def with_bubble_size(heroes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``bubble_size`` by min-max scaling wins within each group, then drop incomplete records."""
    group_window = Window.partitionBy(*by)
    min_wins = F.min("wins").over(group_window)
    max_wins = F.max("wins").over(group_window)
    size_offset = F.try_divide(
        (MAX_BUBBLE_SIZE - MIN_BUBBLE_SIZE) * (F.col("wins") - min_wins),
        max_wins - min_wins,
    )
    with_size = heroes.withColumn(
        "bubble_size", MIN_BUBBLE_SIZE + F.coalesce(size_offset, F.lit(0.0))
    )
    return with_size.dropna(subset=["hero", "wins", "total_matches", "win_rate"])


def _count_distinct_rates(rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct rates with their ``count`` and the group's range. Stays small for large groups."""
    group_window = Window.partitionBy(*by)
    counts = rates.filter("win_rate IS NOT NULL").groupBy(*by, "win_rate").count()
    return counts.withColumns(
        {
            "lo": F.min("win_rate").over(group_window),
            "hi": F.max("win_rate").over(group_window),
        }
    )
