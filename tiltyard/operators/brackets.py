"""Reconstruct single-elimination brackets from the results of each tournament's final rounds.

A round feeds the next one if its winners are exactly the next round's players. This is only possible for rounds that
halve in size down to a single final, so rounds are filtered by match count before player names are compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.operators import matches as m
from tiltyard.operators.ranking import top_n_per_group
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import materialize

# Match counts double with each earlier round and must fit in a signed 64-bit integer, which limits bracket depth.
_MAX_ROUNDS = 63
_ROUND_KEY = ["tournament_id", "round_num"]


def bracket_matches(match_log: DataFrame) -> DataFrame:
    """Return each bracket match with its ``stage``, winning side and the winner's ``next_match_id``."""
    candidate_matches = join_skewed_lookup(
        match_log, _find_elimination_rounds(match_log), _ROUND_KEY
    )
    sides = m.explode_sides(
        materialize(
            m.deduplicate_matches(
                candidate_matches, *_ROUND_KEY, "depth", *m.MATCH_FIELDS
            )
        )
    )
    winners = sides.filter("win = 1 AND depth > 0").selectExpr(
        "tournament_id", "depth", "player", "1 AS surplus"
    )
    participants = sides.selectExpr(
        "tournament_id", "depth + 1 AS depth", "player", "-1 AS surplus", "match_id"
    )
    transitions = materialize(
        winners.unionByName(participants, allowMissingColumns=True)
        .groupBy("tournament_id", "depth", "player")
        .agg(
            F.sum("surplus").alias("surplus"), F.min("match_id").alias("next_match_id")
        )
    )
    # The earliest candidate round has no preceding winners to match, so every tournament has at least one mismatch.
    mismatches = (
        transitions.filter("surplus != 0")
        .groupBy("tournament_id")
        .agg(F.min("depth").alias("first_break"))
    )
    bracket_sides = join_skewed_lookup(
        sides.filter("side = coalesce(winning_side, 1)"),
        mismatches.filter("first_break > 1"),
        "tournament_id",
    )
    return (
        bracket_sides.filter("depth < first_break")
        .join(transitions, ["tournament_id", "depth", "player"], "left")
        .selectExpr(
            "tournament_id",
            "match_id",
            "round_num",
            "shiftleft(2L, depth) AS stage",
            "IF(win = 1, player, NULL) AS winner",
            "IF(win = 1, hero, NULL) AS winning_hero",
            "IF(win = 1, decklist_url, NULL) AS winning_deck",
            "next_match_id",
        )
    )


def cut_chances(match_log: DataFrame) -> DataFrame:
    """Count ``standings`` by Swiss round and cumulative ``wins``, and compute the fraction that ``made_cut``.

    Tournaments are grouped by format: ``swiss_rounds`` and the bracket's ``cut_size``. A player has a
    standing after each round in which they have a match, byes included, even if they drop out later.
    """
    formats = (
        bracket_matches(match_log)
        .groupBy("tournament_id")
        .agg(F.min("round_num").alias("cut_round"), F.max("stage").alias("cut_size"))
    )
    matches = m.deduplicate_matches(
        join_skewed_lookup(match_log, formats, "tournament_id"),
        *formats.columns,
        "round_num",
        *m.NAME_COLUMNS
    )
    # Collapse the bracket into one round, so a player's last round shows whether they made the cut.
    player_rounds = (
        m.explode_sides(matches)
        .filter(F.col("player") != m.BYE_PLAYER_NAME)
        .groupBy(
            *formats.columns,
            "player",
            F.least("round_num", "cut_round").alias("round_num")
        )
        .agg(F.sum("win").alias("wins"))
    )
    player_window = Window.partitionBy("tournament_id", "player")
    standing_columns = {
        "wins": F.sum("wins").over(player_window.orderBy("round_num")),
        "made_cut": F.max("round_num").over(player_window) == F.col("cut_round"),
    }
    return (
        player_rounds.withColumns(standing_columns)
        .filter("round_num < cut_round")
        .groupBy(
            (F.col("cut_round") - 1).alias("swiss_rounds"),
            "cut_size",
            "round_num",
            "wins",
        )
        .agg(F.count("*").alias("standings"), F.count_if("made_cut").alias("made_cut"))
        .withColumn("chance", F.col("made_cut") / F.col("standings"))
    )


def _find_elimination_rounds(match_log: DataFrame) -> DataFrame:
    """Return the rounds that are ``depth`` rounds before a single-match final and have ``2 ** depth`` matches."""
    round_sizes = (
        m.deduplicate_matches(match_log, *_ROUND_KEY).groupBy(_ROUND_KEY).count()
    )
    latest_round_window = Window.partitionBy("tournament_id").orderBy(
        F.desc("round_num")
    )
    return (
        top_n_per_group(
            round_sizes, _MAX_ROUNDS, [F.desc("round_num")], by=["tournament_id"]
        )
        .withColumn(
            "last", F.first(F.struct("round_num", "count")).over(latest_round_window)
        )
        .withColumn("depth", F.col("place") - 1)
        .filter(
            "last.count = 1 AND round_num + depth = last.round_num AND count = shiftleft(1L, depth)"
        )
        .select(*_ROUND_KEY, "depth")
    )
