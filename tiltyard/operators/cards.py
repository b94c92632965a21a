"""Card usage and win rate statistics per hero.

Sides are aggregated to one row per hero and deck before the join with deck contents, so even a list shared by a
third of all players is joined and exploded only once. Hero totals are computed in the same pass: each deck is
counted on its first card, and those counts are summed with a window over the hero's few hundred cards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.functions.cards import (
    all_cards,
    parse_quantity,
    copies_by_card,
    main_cards,
    main_entries,
    named_entries,
)
from tiltyard.functions.dates import utc_month
from tiltyard.functions.evaluation import evaluate_once
from tiltyard.operators import matches as m
from tiltyard.operators.decklists import filter_published
from tiltyard.operators.skew import (
    HotKeys,
    join_large_payload,
    join_skewed_lookup,
    repartition_small_scan,
    with_history,
)
from tiltyard.sinks.scratch import materialize


def full_decks(deck_lists: DataFrame) -> DataFrame:
    """Return ``decklist_url`` and the sorted distinct ``cards`` of each non-empty deck."""
    return _select_nonempty_decks(deck_lists, all_cards(F.col("cards")))


def main_decks(deck_lists: DataFrame) -> DataFrame:
    """Return ``decklist_url`` and the sorted distinct ``cards`` of each non-empty main deck."""
    return _select_nonempty_decks(deck_lists, main_cards(F.col("cards")))


def sides_with_decks(matches: DataFrame) -> DataFrame:
    """Return the sides that have a known hero and a published deck."""
    return filter_published(m.explode_sides(matches)).filter(
        F.col("hero") != m.UNKNOWN_HERO
    )


def hero_decks(match_log: DataFrame) -> DataFrame:
    """Return the distinct (``hero``, ``decklist_url``) pairs for known heroes."""
    return sides_with_decks(match_log).select("hero", "decklist_url").distinct()


def card_usage(match_log: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Compute the deck count, deck share and total copies for each hero and card."""
    decks = join_large_payload(
        hero_decks(match_log),
        _select_nonempty_decks(deck_lists, named_entries(F.col("cards"))),
        "decklist_url",
    )
    entries = decks.withColumn("names", F.col("cards.card")).select(
        "hero", "names", F.posexplode("cards")
    )
    is_first_occurrence = (
        F.array_position("names", F.col("col.card")) == F.col("pos") + 1
    )
    card_counts = entries.groupBy("hero", F.col("col.card").alias("card")).agg(
        F.count_if(is_first_occurrence).alias("decks"),
        F.sum(parse_quantity(F.col("col.quantity"))).alias("copies"),
        F.count_if(F.col("pos") == 0).alias("decks_begun"),
    )
    deck_share = F.col("decks") / _hero_total("decks_begun")
    return card_counts.select(
        "hero", "card", "decks", deck_share.alias("deck_share"), "copies"
    )


def card_trend(match_log: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Compute the monthly count and share of each hero's decks that contain each card."""
    dated_sides = sides_with_decks(match_log.filter("played_at IS NOT NULL"))
    monthly_decks = dated_sides.select(
        utc_month(F.col("played_at")).alias("month"), "hero", "decklist_url"
    ).distinct()
    decks = join_large_payload(monthly_decks, full_decks(deck_lists), "decklist_url")
    entries = decks.select("month", "hero", F.posexplode("cards").alias("pos", "card"))
    card_counts = entries.groupBy("month", "hero", "card").agg(
        F.count("*").alias("decks"), F.count_if(F.col("pos") == 0).alias("decks_begun")
    )
    return card_counts.withColumn(
        "deck_share", F.col("decks") / _hero_total("decks_begun", "month")
    ).drop("decks_begun")


def pitch_profile(match_log: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Compute the mean copies per main deck and the share of all copies for each hero and section."""
    main_deck_entries = _select_nonempty_decks(
        deck_lists, named_entries(main_entries(F.col("cards")))
    )
    entries = join_large_payload(
        hero_decks(match_log), main_deck_entries, "decklist_url"
    ).select("hero", F.posexplode("cards"))
    section_counts = entries.groupBy("hero", "col.section").agg(
        F.sum(parse_quantity(F.col("col.quantity"))).alias("copies"),
        F.count_if(F.col("pos") == 0).alias("decks_begun"),
    )
    mean_copies = F.col("copies") / _hero_total("decks_begun")
    share = F.try_divide("copies", _hero_total("copies"))
    return section_counts.select(
        "hero", "section", mean_copies.alias("mean_copies"), share.alias("share")
    )


def card_win_rates(match_log: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Compute each hero's win rate with and without each card, over decided non-bye matches with a stored deck."""
    matches_with_deck = m.filter_decided(match_log).filter(
        "p1_deck != '' OR p2_deck != ''"
    )
    sides = sides_with_decks(
        m.deduplicate_matches(matches_with_deck, *m.MATCH_FIELDS)
    ).filter(F.col("opponent") != m.BYE_PLAYER_NAME)
    deck_stats = sides.groupBy("hero", "decklist_url").agg(
        F.count("*").alias("matches"), F.sum("win").alias("wins")
    )
    decks = join_large_payload(deck_stats, full_decks(deck_lists), "decklist_url")
    entries = decks.select(
        "hero", "matches", "wins", F.posexplode("cards").alias("pos", "card")
    )
    card_stats = entries.groupBy("hero", "card").agg(
        F.sum("matches").alias("matches_with"),
        F.sum("wins").alias("wins_with"),
        F.sum(F.when(F.col("pos") == 0, F.col("matches"))).alias("matches"),
        F.sum(F.when(F.col("pos") == 0, F.col("wins"))).alias("wins"),
    )
    wins_without = _hero_total("wins") - F.col("wins_with")
    matches_without = _hero_total("matches") - F.col("matches_with")
    rate_columns = {
        "win_rate_with": 100.0 * F.col("wins_with") / F.col("matches_with"),
        "win_rate_without": F.try_divide(100.0 * wins_without, matches_without),
    }
    return card_stats.withColumns(rate_columns).drop("matches", "wins")


def scouted_cards(picks: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Return one row per pick and deck line, with the ``card_share`` of the hero's picks that contain the card.

    ``pos`` is 1-based. A pick with a missing or empty deck gets one row with ``pos`` 0 and is excluded from the shares.
    """
    nonempty_decks = deck_lists.filter(F.size("cards") > 0)
    deck_pick_counts = join_large_payload(
        picks.groupBy("hero", "decklist_url").count(), nonempty_decks, "decklist_url"
    )
    deck_cards = deck_pick_counts.select(
        "hero",
        "count",
        F.posexplode_outer(all_cards(F.col("cards"))).alias("pos", "card"),
    )
    card_pick_counts = deck_cards.groupBy("hero", "card").agg(
        F.sum("count").alias("picks"),
        F.expr("sum(count) FILTER (WHERE coalesce(pos, 0) = 0)").alias("picks_begun"),
    )
    shares = card_pick_counts.select(
        "hero",
        "card",
        (F.col("picks") / _hero_total("picks_begun")).alias("card_share"),
    )
    deck_lines = (
        picks.join(nonempty_decks.hint("merge"), "decklist_url", "left")
        .select(*picks.columns, F.posexplode_outer("cards"))
        .selectExpr(*picks.columns, "coalesce(pos + 1, 0) AS pos", "col.*")
    )
    return join_skewed_lookup(deck_lines, shares, ["hero", "card"], "left").select(
        *deck_lines.columns, "card_share"
    )


def revisions(match_log: DataFrame, deck_lists: DataFrame) -> DataFrame:
    """Diff each player's deck against their previous deck for the same hero, with one row per changed card count."""
    valid_deck_urls = deck_lists.filter(
        F.exists("cards.card", lambda card: card != "")
    ).select("decklist_url")
    dated_sides = sides_with_decks(match_log.filter("played_at IS NOT NULL")).filter(
        F.col("player") != m.BYE_PLAYER_NAME
    )
    side_columns = ["player", "hero", "match_id", "side", "played_at"]
    played_decks = materialize(
        dated_sides.select(*side_columns, "decklist_url")
        .distinct()
        .join(valid_deck_urls, "decklist_url", "left_semi")
    )
    history = with_history(
        played_decks,
        HotKeys.of(played_decks, ["player", "hero"]),
        instant="played_at",
        ties=["match_id", "side"],
        previous={"old_deck": "decklist_url"},
        totals={},
        strictly_earlier=False,
    )
    changes = history.withColumnRenamed("decklist_url", "new_deck").filter(
        "old_deck != new_deck"
    )
    for version in ("old", "new"):
        deck_contents = deck_lists.select(
            F.col("decklist_url").alias(f"{version}_deck"),
            F.col("cards").alias(version),
        )
        changes = changes.join(deck_contents.hint("merge"), f"{version}_deck")
    paired_copies = F.map_zip_with(
        copies_by_card(F.col("old")),
        copies_by_card(F.col("new")),
        lambda _, old, new: F.struct(old.alias("old_copies"), new.alias("new_copies")),
    )
    by_card = changes.select(
        *side_columns,
        "old_deck",
        "new_deck",
        F.explode(paired_copies).alias("card", "copies"),
    )
    return (
        by_card.select("*", "copies.*")
        .drop("copies")
        .filter("NOT old_copies <=> new_copies")
    )


def _select_nonempty_decks(deck_lists: DataFrame, cards: Column) -> DataFrame:
    decks = repartition_small_scan(deck_lists, "decklist_url").select(
        "decklist_url", evaluate_once(cards).alias("cards")
    )
    return decks.filter(F.size("cards") > 0)


def _hero_total(column: str, *partition_columns: str) -> Column:
    return F.sum(column).over(Window.partitionBy("hero", *partition_columns))
