"""Standings and data quality checks for archived tournaments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators import matches as m
from tiltyard.operators.ranking import with_rank
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.operators.stats import count_results
from tiltyard.sinks.scratch import materialize


def compute_standings(match_log: DataFrame, with_hero: bool = False) -> DataFrame:
    """Compute each entrant's win-loss record and ``rank``, ordering by wins and breaking ties by opponent wins.

    ``with_hero`` adds the ``hero`` from the entrant's first match.
    """
    matches = materialize(
        m.deduplicate_matches(
            match_log,
            "tournament_id",
            *m.NAME_COLUMNS,
            *(m.HERO_COLUMNS if with_hero else ())
        )
    )
    sides = m.explode_sides(matches).filter(F.col("player") != m.BYE_PLAYER_NAME)
    win_counts = (
        sides.filter("win = 1")
        .groupBy("tournament_id", F.col("player").alias("opponent"))
        .count()
    )
    with_opponent_wins = join_skewed_lookup(
        sides, win_counts, ["tournament_id", "opponent"], "left"
    )

    opponent_wins = F.coalesce(
        F.sum(F.when(F.col("opponent") != F.col("player"), F.col("count"))), F.lit(0)
    )
    agg_exprs = [*count_results(), opponent_wins.alias("opponent_wins")]
    if with_hero:
        agg_exprs.append(F.min_by("hero", F.struct("match_id", "side")).alias("hero"))
    records = materialize(
        with_opponent_wins.groupBy("tournament_id", "player").agg(*agg_exprs)
    )
    return with_rank(records, ["wins", "opponent_wins"], by=["tournament_id"])


def compute_top_cut_conversion(standings: DataFrame, cut_size: int) -> DataFrame:
    """Count each hero's entries, top cuts and first-place finishes, and compute its top cut conversion rate."""
    counts = standings.groupBy("hero").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("rank") <= cut_size).alias("top_cuts"),
        F.count_if(F.col("rank") == 1).alias("firsts"),
    )
    return counts.withColumn("conversion", F.col("top_cuts") / F.col("entries"))


def audit_tournaments(match_log: DataFrame) -> DataFrame:
    """Count each tournament's data quality issues in one scan, aggregating by match, player-round, round and tournament."""
    is_undated = F.col("played_at").isNull().alias("undated")
    matches = match_log.groupBy(
        "match_id", "tournament_id", "round_num", *m.NAME_COLUMNS, is_undated
    ).count()
    match_metrics = {
        "match_count": F.lit(1),
        "repeated_rows": F.col("count") - 1,
        "byes": (F.col("p1_name") == m.BYE_PLAYER_NAME)
        | (F.col("p2_name") == m.BYE_PLAYER_NAME),
        "no_winner": F.col("winner").isNull(),
        "unknown_winner": F.col("winner").isNotNull() & F.col("winning_side").isNull(),
        "self_matches": F.col("p1_name") == F.col("p2_name"),
        "undated": F.col("undated"),
    }
    # Sum match metrics on side 1 only to avoid double counting; a self-match counts as a single seating.
    first_side_sums = [
        F.sum(F.when(F.col("side") == 1, value.cast("bigint")).otherwise(0)).alias(name)
        for name, value in match_metrics.items()
    ]
    per_player_round = (
        m.explode_sides(matches)
        .filter("side = 1 OR player != opponent")
        .groupBy("tournament_id", "round_num", "player")
        .agg(*first_side_sums, F.count("*").alias("seatings"))
        .withColumn(
            "double_booked",
            ((F.col("seatings") > 1) & (F.col("player") != m.BYE_PLAYER_NAME)).cast(
                "bigint"
            ),
        )
    )
    totals = [F.sum(name).alias(name) for name in [*match_metrics, "double_booked"]]
    per_round = per_player_round.groupBy("tournament_id", "round_num").agg(*totals)
    missing_rounds = F.greatest(F.max("round_num"), F.lit(0)) - F.count_if(
        F.col("round_num") >= 1
    )
    return per_round.groupBy("tournament_id").agg(
        *totals, missing_rounds.alias("missing_rounds")
    )
