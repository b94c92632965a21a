"""Column expressions for a deck's ``cards`` column, an array of (section, card, quantity) structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAIN_SECTION_PREFIX = "Pitch"
HERO_SECTION = "Hero/Equipment"


def named_entries(entries: Column) -> Column:
    """Return the entries whose card name is neither null nor empty."""
    return F.filter(entries, lambda entry: entry["card"] != "")


def main_entries(entries: Column) -> Column:
    """Return the main deck entries, excluding hero and equipment."""
    return F.filter(
        entries, lambda entry: entry["section"].startswith(MAIN_SECTION_PREFIX)
    )


def all_cards(entries: Column) -> Column:
    """Return the sorted, distinct card names across all sections."""
    return F.sort_array(F.array_distinct(named_entries(entries)["card"]))


def main_cards(entries: Column) -> Column:
    """Return the sorted, distinct card names in the main deck."""
    return all_cards(main_entries(entries))


def hero_and_equipment(entries: Column) -> Column:
    """Return the sorted, distinct card names in the hero and equipment section."""
    return all_cards(F.filter(entries, lambda entry: entry["section"] == HERO_SECTION))


def copies_by_card(entries: Column) -> Column:
    """Return a map from each card name to its total quantity across entries."""

    def sum_copies(card: Column) -> Column:
        card_entries = F.filter(entries, lambda entry: entry["card"] == card)
        return F.aggregate(
            card_entries,
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc + parse_quantity(entry["quantity"]),
        )

    return F.map_from_entries(
        F.transform(all_cards(entries), lambda card: F.struct(card, sum_copies(card)))
    )


def deck_fingerprint(cards: Column) -> Column:
    """Return a 16-byte MD5 hash that identifies a deck by its sorted card names."""
    return F.unhex(F.md5(F.to_json(cards)))


def parse_quantity(quantity: Column) -> Column:
    """Parse an entry's quantity as an integer, defaulting to 0 for text such as ``two`` or ``2-3``."""
    return F.when(quantity.rlike(r"\A[0-9]{1,3}\z"), quantity.cast("int")).otherwise(0)
