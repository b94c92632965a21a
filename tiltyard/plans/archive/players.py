"""Player statistics over the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import ranking, scouting, stats
from tiltyard.operators.matches import without_byes
from tiltyard.sinks.scratch import materialize
from tiltyard.sources.tables import read_table


def player_stats(
    spark: SparkSession, data_dir: str, exclude_byes: bool = False
) -> DataFrame:
    """Rank all players by win rate, with the heroes they used. Byes count as wins unless excluded."""
    match_log = read_table(spark, data_dir, "match_log")
    players = stats.player_stats(without_byes(match_log) if exclude_byes else match_log)
    records = players.select(
        "player", "wins", "losses", "win_rate", "heroes", "heroes_used"
    )
    return ranking.with_rate_rank(materialize(records))


def top_players(
    spark: SparkSession, data_dir: str, count: int = ranking.TOP_PLAYERS
) -> DataFrame:
    """Return the players with the highest win rates in the archive."""
    top_ranked = ranking.top_players(
        stats.player_stats(read_table(spark, data_dir, "match_log")), count=count
    )
    return top_ranked.select(
        "place", "player", "wins", "losses", "win_rate", "heroes_used"
    )


def player_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of players who have played each other."""
    return scouting.compute_head_to_head(read_table(spark, data_dir, "match_log"))


def opponent_scouting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's latest hero and cumulative win-loss record prior to each tournament."""
    return scouting.build_entrant_histories(read_table(spark, data_dir, "match_log"))


def player_matchup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's wins against each opposing hero with other players' results, to find matchups to practise."""
    return scouting.compare_matchups_to_field(read_table(spark, data_dir, "match_log"))


def hero_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hero transitions between tournaments: how often players keep their hero and which heroes they switch to."""
    return scouting.hero_switches(opponent_scouting(spark, data_dir))


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, accents, spacing or punctuation, which may split one player's record."""
    return scouting.find_name_variants(read_table(spark, data_dir, "match_log"))
