"""Win rates and their confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def win_rate(wins: Column, total: Column) -> Column:
    """Return the win percentage, rounded half-even to two decimals, or 0 if there are no decided matches."""
    # format_number rounds the double's exact value. bround rounds its decimal string, so it treats 1/4000 as a tie.
    return F.when(
        total > 0, F.format_number(wins / total * 100, 2).cast("double")
    ).otherwise(0.0)


def wilson_interval(wins: Column, total: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson score interval in percent. Its bounds are exactly 0 with no wins and 100 with no losses."""
    centre = wins + z * z / 2
    margin = z * F.sqrt(wins / total * (total - wins) + z * z / 4)
    scale = 100 / (total + z * z)
    lower = F.when(wins == 0, 0.0).otherwise((centre - margin) * scale)
    upper = F.when(wins == total, 100.0).otherwise((centre + margin) * scale)
    return lower, upper
