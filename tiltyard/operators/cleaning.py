"""Clean a table with one row per match: normalize player and hero spellings, and fill missing heroes from decks.

Each rule is first computed as a lookup table from aggregates. A narrow projection of the sides is joined to those
lookups to build the repair log. The log is then applied to the full match rows in a single join, so every change
is logged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.cards import hero_and_equipment
from tiltyard.operators import matches as m
from tiltyard.operators.scouting import NAME_KEY, with_name_key
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import materialize

REPAIRABLE_COLUMNS = ("p1_name", "p1_hero", "p2_name", "p2_hero", "winner")


def name_groups(matches: DataFrame) -> DataFrame:
    """Return each ``player`` with a near-duplicate name, their ``matches`` count and the canonical ``main`` spelling.

    Two spellings that occur in the same round of a tournament belong to different people. The group's other
    matches are then ambiguous, so all of its rows report the first such round in ``clash``.
    """
    name_counts = with_name_key(
        materialize(
            _count_matches_by(matches, "player", "opponent").filter(
                F.col("player") != m.BYE_PLAYER_NAME
            )
        )
    )
    groups = name_counts.groupBy(NAME_KEY).agg(
        _canonical_spelling("player"), F.count("*").alias("spellings")
    )
    variants = materialize(
        join_skewed_lookup(
            name_counts, groups.filter("spellings > 1"), NAME_KEY
        ).select("player", "matches", "main")
    )
    conflicts = (
        m.explode_sides(matches)
        .join(variants, "player")
        .groupBy("main", "tournament_id", "round_num")
        .agg((F.min("player") != F.max("player")).alias("has_two"))
        .filter("has_two")
        .groupBy("main")
        .agg(F.min(F.struct("tournament_id", "round_num")).alias("clash"))
    )
    return variants.join(conflicts, "main", "left")


def hero_spellings(matches: DataFrame) -> DataFrame:
    """Map each known ``hero`` to the canonical spelling (``main``) among its case variants."""
    hero_counts = materialize(
        _count_matches_by(matches, "hero", "opponent_hero").filter(
            F.col("hero") != m.UNKNOWN_HERO
        )
    )
    normalized = hero_counts.withColumn("spelling", F.lower("hero"))
    return normalized.join(
        normalized.groupBy("spelling").agg(_canonical_spelling("hero")), "spelling"
    ).select("hero", "main")


def deck_heroes(
    matches: DataFrame, deck_lists: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Count the ``heroes`` in each stored deck used by a side with no hero; ``main`` is the first alphabetically."""
    missing_hero_urls = (
        m.explode_sides(matches)
        .filter(F.col("hero") == m.UNKNOWN_HERO)
        .select("decklist_url")
        .distinct()
    )
    cards = deck_lists.select(
        "decklist_url", hero_and_equipment(F.col("cards")).alias("cards")
    )
    candidate_cards = cards.join(missing_hero_urls, "decklist_url", "semi").select(
        "decklist_url", F.explode_outer("cards").alias("card")
    )
    canonical_heroes = spellings.filter("hero = main").withColumnRenamed("hero", "card")
    by_deck = candidate_cards.join(canonical_heroes, "card", "left").groupBy(
        "decklist_url"
    )
    return by_deck.agg(F.count("main").alias("heroes"), F.min("main").alias("main"))


def repair_log(
    matches: DataFrame, names: DataFrame, spellings: DataFrame, decks: DataFrame
) -> DataFrame:
    """List the repairs from the three lookups as ``match_id``, ``column``, ``old_value``, ``new_value`` and ``reason``.

    The winner is renamed along with its side and set to null if it matches neither side, so no match result changes.
    """

    def to_log_entries(
        df: DataFrame, column: Column, old_value_column: str, reason: str
    ) -> DataFrame:
        changes = df.select("match_id", column, old_value_column, "main", F.lit(reason))
        return changes.toDF("match_id", "column", "old_value", "new_value", "reason")

    sides, name_column, hero_column = m.explode_sides(matches), *(
        F.format_string(f"p%d_{field}", "side") for field in ("name", "hero")
    )
    renamed_players = sides.join(
        names.filter("clash IS NULL AND player != main"), "player"
    )
    inferred_heroes = sides.filter(F.col("hero") == m.UNKNOWN_HERO).join(
        decks.filter("heroes = 1"), "decklist_url"
    )
    invalid_winners = matches.filter(F.isnotnull("winner") & m.winning_side().isNull())
    columns_to_repair = F.explode(
        F.array_compact(F.array(name_column, F.when(F.col("win") == 1, "winner")))
    )
    return (
        to_log_entries(renamed_players, columns_to_repair, "player", "spelling")
        .union(
            to_log_entries(
                sides.join(spellings.filter("hero != main"), "hero"),
                hero_column,
                "hero",
                "spelling",
            )
        )
        .union(to_log_entries(inferred_heroes, hero_column, "hero", "named_by_deck"))
        .union(
            to_log_entries(
                invalid_winners.withColumn("main", F.lit(None)),
                F.lit("winner"),
                "winner",
                "names_neither_side",
            )
        )
    )


def apply_repairs(matches: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the output of ``repair_log`` to the matches and add a ``repaired`` flag."""
    new_values = F.map_from_entries(
        F.collect_list(F.struct("column", "new_value"))
    ).alias("new")
    joined = matches.join(
        repairs.groupBy("match_id").agg(new_values), "match_id", "left"
    )
    repaired_columns = {
        name: F.expr(f"IF(map_contains_key(new, '{name}'), new['{name}'], {name})")
        for name in REPAIRABLE_COLUMNS
    }
    return joined.withColumns(repaired_columns | {"repaired": F.isnotnull("new")}).drop(
        "new"
    )


def find_missing_heroes(repaired_matches: DataFrame, decks: DataFrame) -> DataFrame:
    """Return the non-bye sides whose hero is still missing, with the ``reason``."""
    missing_hero_sides = m.explode_sides(repaired_matches).filter(
        (F.col("hero") == m.UNKNOWN_HERO) & (F.col("player") != m.BYE_PLAYER_NAME)
    )
    reason = (
        F.when(F.coalesce("decklist_url", F.lit("")) == "", "no_deck")
        .when(F.isnull("heroes"), "deck_not_stored")
        .when(F.col("heroes") == 0, "deck_names_no_hero")
        .otherwise("deck_names_several_heroes")
    )
    with_reason = missing_hero_sides.join(decks, "decklist_url", "left").withColumn(
        "reason", reason
    )
    return with_reason.select(
        "match_id", "side", "tournament_id", "player", "decklist_url", "reason"
    )


def _count_matches_by(
    matches: DataFrame, column: str, opponent_column: str
) -> DataFrame:
    """Count ``matches`` per value of ``column``. A value that appears on both sides of a match counts once."""
    return (
        m.explode_sides(matches)
        .filter(f"side = 1 OR {column} != {opponent_column}")
        .groupBy(column)
        .agg(F.count("*").alias("matches"))
    )


def _canonical_spelling(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("matches"), column)).alias("main")
