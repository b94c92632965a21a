"""Parse deck pages into sections of cards with their quantities and image URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.cards import HERO_SECTION
from tiltyard.functions.markup import ROOT, HtmlPage
from tiltyard.functions.text import strip
from tiltyard.operators import pages

# Maps the table headings on a deck page to section names.
SECTIONS = {
    "Hero / Weapon / Equipment": HERO_SECTION,
    "Pitch 0": "Pitch 0",
    "Pitch 1": "Pitch 1",
    "Pitch 2": "Pitch 2",
    "Pitch 3": "Pitch 3",
}

_LINES_SCHEMA = "map<string, array<struct<line: string, card: string, href: string, has_preview: boolean, src: string>>>"


def parse_decks(
    deck_pages: DataFrame, requested_decks: DataFrame | None = None
) -> DataFrame:
    """Parse the latest fetch of each deck page into one row, where ``sections`` maps each section to its cards.

    A missing image URL or a heading outside any table rejects the whole deck and sets its ``reason``.
    If ``requested_decks`` is given, pages are filtered to its ``decklist_url`` values before parsing.
    """
    fetches = pages.get_latest_fetches(deck_pages)
    if requested_decks is not None:
        fetches = fetches.join(
            requested_decks.select(F.col("decklist_url").alias("url")).distinct(), "url"
        )
    parsed = pages.parse(
        pages.with_html(fetches, deck_pages), _parse_sections, _LINES_SCHEMA
    )

    lines = F.flatten(F.map_values("parsed"))
    is_missing_image = F.exists(lines, lambda line: line["href"].isNull())
    is_missing_large_image = F.exists(
        lines, lambda line: line["has_preview"] & line["src"].isNull()
    )
    reason = (
        F.when(lines.isNull(), "no_table")
        .when(is_missing_image, "no_image")
        .when(is_missing_large_image, "no_large_image")
    )
    sections = F.transform_values(
        "parsed", lambda _, section: F.transform(section, _card_struct)
    )
    return parsed.select(
        F.col("url").alias("decklist_url"),
        "fetch_id",
        reason.alias("reason"),
        sections.alias("sections"),
    )


def filter_valid_decks(decks: DataFrame) -> DataFrame:
    """Return the decks that parsed successfully."""
    return decks.filter("reason IS NULL").drop("reason")


def rejected(decks: DataFrame) -> DataFrame:
    """Return the decks that failed to parse, with their ``fetch_id`` and rejection ``reason``."""
    return decks.filter("reason IS NOT NULL").select(
        "decklist_url", "fetch_id", "reason"
    )


def find_unreadable_decks(decks: DataFrame, requested_decks: DataFrame) -> DataFrame:
    """Return the rejected decks and the requested decks that have no current page, each with a ``reason``."""
    missing_decks = (
        requested_decks.select("decklist_url")
        .distinct()
        .join(decks, "decklist_url", "left_anti")
    )
    return rejected(decks).unionByName(
        missing_decks.withColumn("reason", F.lit("no_page")), allowMissingColumns=True
    )


def explode_cards(decks: DataFrame) -> DataFrame:
    """Explode valid decks into one row per card; ``pos`` is the 1-based position within a section."""
    sections = filter_valid_decks(decks).select(
        "decklist_url", F.explode("sections").alias("section", "cards")
    )
    cards = sections.select("decklist_url", "section", F.posexplode("cards"))
    return cards.select(
        "decklist_url", "section", (F.col("pos") + 1).alias("pos"), "col.*"
    )


def flatten_sections(sections: Column) -> Column:
    """Flatten a deck into one array of (section, card, quantity), ordered by section name and then page order."""

    def get_section_entries(section_name: Column) -> Column:
        return F.transform(
            sections[section_name],
            lambda card: F.struct(
                section_name.alias("section"),
                card["card"].alias("card"),
                card["quantity"].alias("quantity"),
            ),
        )

    return F.flatten(
        F.transform(F.sort_array(F.map_keys(sections)), get_section_entries)
    )


def _card_struct(line: Column) -> Column:
    return F.struct(
        line["card"].alias("card"),
        strip(F.substring_index(line["line"], "x", 1)).alias("quantity"),
        line["href"].alias("normal_img"),
        F.when(line["has_preview"], line["src"])
        .otherwise(line["href"])
        .alias("large_img"),
    )


def _parse_sections(page: HtmlPage) -> list[tuple]:
    """Pair each section with the linked rows under its first heading, or None if that heading is outside a table."""

    def parse_line(row: int, link: int) -> tuple:
        preview = page.find(link, "span")
        image_fields = (
            page.attribute(link, "href"),
            preview is not None,
            page.attribute(page.find(preview, "img"), "src"),
        )
        return page.compact_text(row), page.compact_text(link), *image_fields

    remaining_sections = dict(SECTIONS)
    sections = {HERO_SECTION: []}
    for heading in page.find_all(ROOT, "th"):
        if section := remaining_sections.pop(page.sole_text(heading), None):
            rows = page.find_all(table := page.enclosing(heading, "table"), "tr")[1:]
            sections[section] = table and [
                parse_line(row, link) for row in rows if (link := page.find(row, "a"))
            ]
    return list(sections.items())
