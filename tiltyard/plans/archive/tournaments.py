"""Per-tournament and cross-tournament queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators import brackets, matrices, metagame, ranking, stats, tournaments
from tiltyard.sources.tables import read_table

PER_TOURNAMENT = ["tournament_id"]


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tournaments, matches, players and heroes in the archive."""
    return stats.summary_metrics(read_table(spark, data_dir, "match_log"))


def player_stats_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win-loss record and heroes used per tournament."""
    players = stats.player_stats(
        read_table(spark, data_dir, "match_log"), PER_TOURNAMENT
    )
    return players.select(
        "tournament_id", "player", "wins", "losses", "win_rate", "heroes_used"
    )


def hero_stats_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's win-loss record per tournament, the input to cross-tournament comparisons."""
    return stats.hero_stats(
        read_table(spark, data_dir, "match_log"), ["tournament_id", "tournament"]
    )


def matchups_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero-versus-hero win-loss records per tournament."""
    return stats.hero_matchups(read_table(spark, data_dir, "match_log"), PER_TOURNAMENT)


def top_players_by_tournament(
    spark: SparkSession, data_dir: str, count: int = ranking.TOP_PLAYERS
) -> DataFrame:
    """Return the top ``count`` players by win rate in each tournament."""
    players = stats.compute_player_records(
        read_table(spark, data_dir, "match_log"), PER_TOURNAMENT
    )
    top_players = ranking.top_players(players, PER_TOURNAMENT, count)
    return top_players.select(
        "tournament_id", "place", "player", "wins", "losses", "win_rate"
    )


def hero_tournament_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hero-by-tournament matrix of win rate, matches and wins, zero-filled for absent heroes."""
    return matrices.hero_tournament_grid(hero_stats_by_tournament(spark, data_dir))


def comparison_top_heroes(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` heroes across tournaments by mean win rate, matches and wins."""
    return metagame.get_top_heroes_by_metric(
        stats.hero_stats(read_table(spark, data_dir, "match_log"), PER_TOURNAMENT),
        count,
    )


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament's standings, with ties broken by opponents' total wins."""
    return tournaments.compute_standings(read_table(spark, data_dir, "match_log"))


def hero_top_cut_conversion(
    spark: SparkSession, data_dir: str, cut: int = 8
) -> DataFrame:
    """Compute how often each hero's players reach the top cut or finish first."""
    standings = tournaments.compute_standings(
        read_table(spark, data_dir, "match_log"), with_hero=True
    )
    return tournaments.compute_top_cut_conversion(standings, cut)


def knockout_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each tournament's knockout bracket from its results, with each match's winner, hero and deck."""
    return brackets.bracket_matches(read_table(spark, data_dir, "match_log"))


def cut_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical probability of making the top cut by tournament format, round and win count."""
    return brackets.cut_chances(read_table(spark, data_dir, "match_log"))


def match_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tournament for data quality issues that distort win rates."""
    return tournaments.audit_tournaments(read_table(spark, data_dir, "match_log"))
