"""Hero and matchup statistics over the whole archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import matrices, metagame, ranking, stats
from tiltyard.operators.matches import without_byes
from tiltyard.plans.run import JobRun
from tiltyard.sources.tables import read_table

RECENT_FIELD_START = date(2025, 4, 1)
PERCENTILES = (10, 25, 50, 75, 90)


def hero_stats(
    spark: SparkSession, data_dir: str, exclude_byes: bool = False
) -> DataFrame:
    """Rank all heroes by win rate, with their play counts. Byes count as matches unless excluded."""
    match_log = read_table(spark, data_dir, "match_log")
    return ranking.with_rate_rank(
        stats.hero_stats(without_byes(match_log) if exclude_byes else match_log)
    )


def hero_matchups(
    spark: SparkSession, data_dir: str, exclude_byes: bool = False
) -> DataFrame:
    """Compute the wins, losses and win rate of each hero against each opposing hero."""
    match_log = read_table(spark, data_dir, "match_log")
    return stats.hero_matchups(without_byes(match_log) if exclude_byes else match_log)


def matchup_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_matches: int = matrices.DEFAULT_MIN_MATCHES,
) -> DataFrame:
    """Build the full hero-versus-hero win rate matrix, masking matchups with fewer than ``min_matches`` matches.

    Writes the CSV ``matchup_matrix`` with a row per hero and a column per opposing hero.
    """
    with JobRun(
        spark, "matchup_matrix", data_dir, output_dir, min_matches=min_matches
    ) as run:
        matchups = stats.hero_matchups(run.read("match_log"))
        grid = run.store_result(
            "matchup_grid", matrices.matchup_grid, matchups, min_matches
        )
        pivoted = matrices.pivot_by_hero(grid, ["hero"], "opponent_hero", "win_rate")
        run.export("matchup_matrix", pivoted.sortWithinPartitions("hero"))
    return grid


def polarized_matchups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ranking.DEFAULT_POLARIZATION_THRESHOLD,
) -> DataFrame:
    """Return the polarized matchups, ranked by their deviation from a 50% win rate."""
    polarized = ranking.filter_polarized(hero_matchups(spark, data_dir), threshold)
    return ranking.with_rate_rank(polarized.drop("wins", "losses"), "deviation")


def hero_win_rate_intervals(
    spark: SparkSession, data_dir: str, z: float = 1.96
) -> DataFrame:
    """Compute hero win rates with confidence intervals, excluding byes, mirror matches and duplicates."""
    return metagame.compute_win_rate_intervals(
        read_table(spark, data_dir, "match_log"), z
    )


def hero_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's metagame share and results by month."""
    return metagame.compute_monthly_trend(read_table(spark, data_dir, "match_log"))


def hero_field_expectation(
    spark: SparkSession, data_dir: str, since: date = RECENT_FIELD_START
) -> DataFrame:
    """Compute each hero's expected win rate against the recent field, to help choose a hero for the next event."""
    return metagame.compute_expected_win_rates(
        read_table(spark, data_dir, "match_log"), since
    )


def approx_unique_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct players per hero, by quarter and overall.

    Writes ``player_sketches``, which can be merged over any longer period without rescanning the matches.
    """
    with JobRun(spark, "approx_unique_players", data_dir, output_dir) as run:
        sketches = run.store(
            "player_sketches", metagame.player_sketches(run.read("match_log"))
        )
    return metagame.estimate_distinct_players(sketches)


def approx_win_rate_quantiles(
    spark: SparkSession, data_dir: str, min_matches: int = 5
) -> DataFrame:
    """Estimate quantiles of player win rates per hero, to show how much a hero's results depend on player skill."""
    return metagame.compute_win_rate_quantiles(
        read_table(spark, data_dir, "match_log"), PERCENTILES, min_matches
    )
