"""Convert crawled matches and decks to the archive schema, so that the archive's queries and models run on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.dates import SECONDS_PER_DAY
from tiltyard.operators import deck_pages, links
from tiltyard.operators.matches import MATCH_FIELDS
from tiltyard.operators.ranking import with_global_row_number
from tiltyard.operators.skew import join_skewed_lookup

# A match_id bit-packs tournament, round and row. No page small enough to store in a table can overflow the row bits.
ROUND_BITS = 5
ROW_BITS = 26
TOURNAMENT_IDS_SCHEMA = "tournament_url string, tournament_id bigint"


def assign_tournament_ids(tournaments: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """A ``tournament_id`` above all known ones for each ``tournament_url`` that has none yet."""
    new_urls = (
        tournaments.select("tournament_url")
        .distinct()
        .join(existing_ids, "tournament_url", "left_anti")
    )
    max_id = existing_ids.agg(F.max("tournament_id")).first()[0] or 0
    return with_global_row_number(new_urls, ["tournament_url"], "number").select(
        "tournament_url", (F.col("number") + max_id).alias("tournament_id")
    )


def as_match_log(matches: DataFrame, ids: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a ``match_id`` ordered by tournament, round and row, plus the tournament's id, title and date.

    Round pages have no match timestamps, so ``played_at`` is midnight UTC on the event date, or null
    if no calendar has a date for the tournament.
    """
    tournaments = links.with_title(ids).join(dates, "tournament_url", "left")
    played_at = F.timestamp_seconds(
        F.unix_date("event_date").cast("bigint") * SECONDS_PER_DAY
    ).alias("played_at")
    match_id = F.shiftleft(
        F.shiftleft("tournament_id", ROUND_BITS) + F.col("round_num"), ROW_BITS
    ) + F.col("row_idx")
    key_cols = [
        match_id.alias("match_id"),
        "tournament_id",
        "tournament",
        "round_num",
        "row_idx",
    ]
    return join_skewed_lookup(matches, tournaments, "tournament_url").select(
        *key_cols, *MATCH_FIELDS, played_at, "scraped_at"
    )


def to_deck_lists(decks: DataFrame) -> DataFrame:
    """Return one row per parsed deck page with its entries as ``cards``, which is null for a rejected deck."""
    entries = F.when(
        F.col("reason").isNull(), deck_pages.flatten_sections(F.col("sections"))
    )
    return decks.select("decklist_url", entries.alias("cards"))
