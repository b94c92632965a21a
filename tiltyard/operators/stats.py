"""Wins, losses and win rates of players, heroes and matchups.

``by`` lists additional grouping columns, such as the tournament, so that one job covers all tournaments.
The counts are sums, which are partially aggregated before the shuffle, so a hot key such as a popular hero,
the bye or a large league contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.rates import win_rate
from tiltyard.operators.matches import filter_decided, explode_sides, winning_side

MATCHUP_KEY = ("hero", "opponent_hero")
RECORD_COLUMNS = ("wins", "losses", "total_matches", "win_rate")


def count_results() -> list[Column]:
    """Return aggregate expressions that count ``wins`` and ``losses`` from per-side rows."""
    return [F.sum("win").alias("wins"), F.sum("loss").alias("losses")]


def sum_results() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated ``wins`` and ``losses``."""
    return [F.sum("wins").alias("wins"), F.sum("losses").alias("losses")]


def with_win_rate(records: DataFrame) -> DataFrame:
    """Add ``total_matches`` and ``win_rate`` to rows with ``wins`` and ``losses``."""
    total = F.col("wins") + F.col("losses")
    return records.withColumns(
        {"total_matches": total, "win_rate": win_rate(F.col("wins"), total)}
    )


def hero_stats(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each hero's win-loss record over decided matches. A mirror match adds one win and one loss."""
    return with_win_rate(
        explode_sides(filter_decided(matches))
        .groupBy(*by, "hero")
        .agg(*count_results())
    )


def hero_matchups(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each hero's win-loss record against each opposing hero over decided matches."""
    return with_win_rate(
        explode_sides(filter_decided(matches))
        .groupBy(*by, *MATCHUP_KEY)
        .agg(*count_results())
    )


def merge_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll up partial win-loss records, such as per-tournament ones, into one row per key."""
    return with_win_rate(records.groupBy(*key).agg(*sum_results()))


def compute_player_records(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute every player's win-loss record, like ``player_stats`` but without the cost of collecting heroes."""
    return with_win_rate(
        explode_sides(matches).groupBy(*by, "player").agg(*count_results())
    )


def compute_player_hero_records(
    matches: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count wins and losses per player and hero, including heroes used only in undecided matches."""
    return explode_sides(matches).groupBy(*by, "player", "hero").agg(*count_results())


def compute_player_totals(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``compute_player_hero_records`` output to one row per player, with ``heroes`` and ``heroes_used``."""
    totals = records.groupBy(*by, "player").agg(
        *sum_results(), F.sort_array(F.collect_set("hero")).alias("heroes")
    )
    return with_win_rate(totals).withColumn("heroes_used", F.array_join("heroes", ", "))


def player_stats(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute every player's win-loss record and heroes. Players with no decided matches have a win rate of 0."""
    return compute_player_totals(compute_player_hero_records(matches, by), by)


def summary_metrics(match_log: DataFrame) -> DataFrame:
    """Return one row with exact counts of tournaments, matches, players and heroes, computed in a single scan."""
    unpivoted = match_log.withColumn(
        "is_decided", winning_side().isNotNull()
    ).selectExpr(
        """stack(5,
            'tournament', CAST(tournament_id AS STRING),
            'player', p1_name,
            'player', p2_name,
            'hero', IF(is_decided, p1_hero, NULL),
            'hero', IF(is_decided, p2_hero, NULL)) AS (kind, name)"""
    )
    value_counts = (
        unpivoted.filter("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(F.count("*").alias("mentions"))
    )
    return value_counts.selectExpr(
        "count_if(kind = 'tournament') AS tournaments",
        "coalesce(sum(mentions) FILTER (WHERE kind = 'tournament'), 0) AS match_count",
        "count_if(kind = 'player') AS unique_players",
        "count_if(kind = 'hero') AS unique_heroes",
    )
