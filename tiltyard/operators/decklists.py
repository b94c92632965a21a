"""Build and filter the catalogue of decklists by player, hero and tournament."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators.matches import explode_sides

ENTRY_COLUMNS = ("player", "hero", "decklist_url")
Selection = Sequence[str] | None


def filter_published(entries: DataFrame) -> DataFrame:
    """Keep the entries whose decklist URL is neither null nor empty."""
    return entries.filter(F.col("decklist_url") != "")


def archive_entries(match_log: DataFrame) -> DataFrame:
    """Return one entry per match side in the archive, with its ``position`` in load order."""
    return explode_sides(match_log).select(
        *ENTRY_COLUMNS, "tournament", F.struct("match_id", "side").alias("position")
    )


def build_decklist_catalogue(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate entries by player, hero and URL, keeping the last ``tournament`` and the ``first_position``."""
    return entries.groupBy(*by, *ENTRY_COLUMNS).agg(
        F.max_by("tournament", "position").alias("tournament"),
        F.min("position").alias("first_position"),
    )


def first_per_player(decklists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each player's earliest catalogue row by ``first_position``."""
    first_entry = F.min_by(
        F.struct("hero", "decklist_url", "tournament"), "first_position"
    )
    return (
        decklists.groupBy(*by, "player")
        .agg(first_entry.alias("first"))
        .select(*by, "player", "first.*")
    )


def filter_decklists(
    decklists: DataFrame,
    tournaments: Selection = None,
    heroes: Selection = None,
    season: str | None = None,
) -> DataFrame:
    """Filter by tournament title, hero and ``season`` (a title suffix). Filters set to None are skipped."""
    for column, allowed_values in (("tournament", tournaments), ("hero", heroes)):
        if allowed_values is not None:
            decklists = decklists.filter(F.col(column).isin(list(allowed_values)))
    return (
        decklists.filter(F.col("tournament").endswith(season)) if season else decklists
    )


def count_facets(decklists: DataFrame) -> DataFrame:
    """Count the decklists for each value of the tournament, hero and player facets."""
    facet_values = decklists.unpivot(
        [], ["tournament", "hero", "player"], "facet", "choice"
    )
    return facet_values.groupBy("facet", "choice").agg(F.count("*").alias("decklists"))


def deck_lengths(deck_lists: DataFrame) -> DataFrame:
    """Return the number of ``card_lines`` in each stored deck; null if the deck could not be parsed."""
    return deck_lists.select(
        "decklist_url", F.array_size("cards.section").alias("card_lines")
    )


def with_card_lines(decklists: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add ``card_lines`` from ``deck_lengths``; null if the deck is not stored."""
    return decklists.join(lengths, "decklist_url", "left").select(
        *decklists.columns, "card_lines"
    )
