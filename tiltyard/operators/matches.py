"""Match-level and side-level transformations that all statistics build on.

A match table has ``p1_name``, ``p1_hero``, ``p2_name``, ``p2_hero`` and ``winner``, and optionally
``p1_deck`` and ``p2_deck``. Player 1 wins if ``winner`` equals their name, otherwise player 2 if it equals
theirs; any other match is undecided. A bye is recorded as a regular win against the player ``None``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYE_PLAYER_NAME = "None"
UNKNOWN_HERO = ""
NAME_COLUMNS = ("p1_name", "p2_name", "winner")
HERO_COLUMNS = ("p1_hero", "p2_hero")
DECK_COLUMNS = ("p1_deck", "p2_deck")
MATCH_FIELDS = (
    "p1_name",
    "p1_hero",
    "p1_deck",
    "p2_name",
    "p2_hero",
    "p2_deck",
    "winner",
)

# Maps each side-level column to its source match columns for side 1 and side 2.
_SIDE_COLUMNS = {
    "player": ("p1_name", "p2_name"),
    "hero": ("p1_hero", "p2_hero"),
    "decklist_url": ("p1_deck", "p2_deck"),
    "opponent": ("p2_name", "p1_name"),
    "opponent_hero": ("p2_hero", "p1_hero"),
}


def winning_side() -> Column:
    """Return the winning side (1 or 2), or null if undecided. Side 1 takes precedence if the names are equal."""
    return F.expr("CASE winner WHEN p1_name THEN 1 WHEN p2_name THEN 2 END")


def winning_hero() -> Column:
    """Return the hero on the winning side."""
    return F.expr("CASE winner WHEN p1_name THEN p1_hero WHEN p2_name THEN p2_hero END")


def round_label() -> Column:
    """Return the round's display label, such as ``Round 3``."""
    return F.concat(F.lit("Round "), F.col("round_num").cast("string"))


def filter_decided(matches: DataFrame) -> DataFrame:
    """Keep matches won by one of the two players."""
    return matches.filter("winner = p1_name OR winner = p2_name")


def without_byes(matches: DataFrame) -> DataFrame:
    """Filter out byes."""
    return matches.filter(
        (F.col("p1_name") != BYE_PLAYER_NAME) & (F.col("p2_name") != BYE_PLAYER_NAME)
    )


def filter_known_heroes(matches: DataFrame) -> DataFrame:
    """Keep matches in which both heroes are known."""
    return matches.filter(
        (F.col("p1_hero") != UNKNOWN_HERO) & (F.col("p2_hero") != UNKNOWN_HERO)
    )


def exclude_mirrors(matches: DataFrame) -> DataFrame:
    """Keep matches between two different heroes."""
    return matches.filter("p1_hero != p2_hero")


def filter_distinct_players(matches: DataFrame) -> DataFrame:
    """Filter out byes and matches in which both players have the same name."""
    return without_byes(matches).filter("p1_name != p2_name")


def deduplicate_matches(match_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``match_id`` with the given columns; rows sharing an ID are redelivered duplicates."""
    return match_log.select("match_id", *columns).distinct()


def get_rated_matches(match_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, decided matches between distinct players, with ``loser`` and the given extra columns."""
    matches = deduplicate_matches(
        filter_decided(filter_distinct_players(match_log)), *NAME_COLUMNS, *columns
    )
    return matches.withColumn("loser", F.expr("IF(winner = p1_name, p2_name, p1_name)"))


def explode_sides(matches: DataFrame) -> DataFrame:
    """Return two rows per match, with ``side``, player, hero, deck, opponent, opponent hero, ``win`` and ``loss``.

    The original match columns are preserved. The input is scanned once, and unused columns are pruned.
    """
    input_columns = set(matches.columns)
    side_exprs = [
        f"IF(side = 1, {side1_column}, {side2_column}) AS {name}"
        for name, (side1_column, side2_column) in _SIDE_COLUMNS.items()
        if side1_column in input_columns
    ]
    return (
        matches.withColumn("winning_side", winning_side())
        .selectExpr("*", "explode(array(1, 2)) AS side")
        .selectExpr(
            "*",
            *side_exprs,
            "CAST(winning_side <=> side AS INT) AS win",
            "CAST(winning_side <=> 3 - side AS INT) AS loss",
        )
    )


def match_results(matches: DataFrame) -> DataFrame:
    """The matches with their ``round`` label and ``winning_hero``."""
    return matches.withColumns({"round": round_label(), "winning_hero": winning_hero()})


def player_details(matches: DataFrame) -> DataFrame:
    """Return one row per match side with its ``round`` label and ``result``.

    The result only compares ``winner`` with the player's name, so an undecided match yields two
    losses, and a decided match between players with the same name yields two wins.
    """
    result = F.when(F.col("winner") == F.col("player"), "Win").otherwise("Loss")
    return explode_sides(matches).withColumns(
        {"round": round_label(), "result": result}
    )
