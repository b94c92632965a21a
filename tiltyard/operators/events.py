"""Parse calendar, event and resources pages to discover tournament results URLs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.dates import event_date, event_status, contains_month_name
from tiltyard.functions.markup import ROOT, HtmlPage, resolve_link
from tiltyard.functions.urls import results_url
from tiltyard.operators import pages

# CSS classes and text markers used to locate the relevant cards on these pages.
SECTION_CLASS = "block-pageLinkBlockWithURL"
CARD_CLASS = "listblock-item"
LINK_CLASS = "item-link"
NAME_CLASS = "p-0"
FORMAT_CLASS = "m-0"
RESOURCES_HEADING = "Pairings, Results, and Standings"
DEFAULT_FORMAT = "Classic Constructed"

# Default values for event cards with a missing name or dates.
UNKNOWN_EVENT = "Unknown Event"
NO_DATES = "No dates"

EVENT_KEY = ("calendar_url", "event_no")

_SECTIONS_SCHEMA = "array<struct<month: string, cards: array<struct<name: string, event_url: string, dates: string>>>>"
_TOURNAMENT_CARDS_SCHEMA = (
    "array<struct<card_no: int, name: string, format: string, url: string>>"
)


def parse_month_sections(event_pages: DataFrame, site: str) -> DataFrame:
    """Return one row per calendar, with the ``sections`` whose heading contains a month name and their cards."""

    def extract_sections(page: HtmlPage) -> list[tuple]:
        def extract_event(card: int) -> tuple:
            link = page.find(card, "a", LINK_CLASS)
            url = resolve_link(f"{site}/", page.attribute(link, "href"))
            return (
                page.text(page.find(link, "h5")),
                url,
                page.text(page.find(link, "p")),
            )

        return [
            (
                page.text(page.find(section, "h2")),
                [
                    extract_event(card)
                    for card in page.find_all(section, "div", CARD_CLASS)
                ],
            )
            for section in page.find_all(ROOT, "div", SECTION_CLASS)
        ]

    calendars = _parse_pages(
        event_pages, "calendar", extract_sections, _SECTIONS_SCHEMA
    )
    sections = F.filter("parsed", lambda section: contains_month_name(section["month"]))
    return calendars.select(
        F.col("url").alias("calendar_url"), sections.alias("sections")
    )


def cards_per_month(calendars: DataFrame) -> DataFrame:
    """Count the sections and cards per month heading, including cards without a link."""
    sections = calendars.select(F.inline("sections"))
    return sections.groupBy("month").agg(
        F.count("*").alias("sections"), F.sum(F.size("cards")).alias("cards")
    )


def calendar_events(calendars: DataFrame) -> DataFrame:
    """Return one row per linked card in a month section, with a 1-based ``event_no`` within each calendar."""
    linked_cards = F.expr("""flatten(transform(sections, section -> transform(
            filter(section.cards, card -> card.event_url IS NOT NULL),
            card -> named_struct('month', section.month, 'card', card))))""")
    return calendars.select("calendar_url", F.posexplode(linked_cards)).select(
        "calendar_url",
        (F.col("pos") + 1).alias("event_no"),
        "col.month",
        F.coalesce("col.card.name", F.lit(UNKNOWN_EVENT)).alias("name"),
        "col.card.event_url",
        F.coalesce("col.card.dates", F.lit(NO_DATES)).alias("dates"),
    )


def with_status(events: DataFrame, as_of: date) -> DataFrame:
    """Add the ``event_date`` parsed from ``dates`` and a ``status`` of past or upcoming."""
    dated_events = events.withColumn("event_date", event_date(F.col("dates")))
    return dated_events.withColumn("status", event_status(F.col("event_date"), as_of))


def parse_resources_links(event_pages: DataFrame) -> DataFrame:
    """Extract each event page's link to its pairings and results, skipping events without one."""
    links = _parse_pages(
        event_pages, "event", _extract_resources_link, "string"
    ).filter("parsed IS NOT NULL")
    return links.select(
        F.col("url").alias("event_url"), F.col("parsed").alias("resources_url")
    )


def parse_resources_pages(event_pages: DataFrame, game_format: str) -> DataFrame:
    """Return each resources page's linked ``cards`` matching the format; ``card_no`` is assigned before filtering."""
    parsed_pages = _parse_pages(
        event_pages, "resources", _extract_cards, _TOURNAMENT_CARDS_SCHEMA
    )
    matching_cards = F.filter(
        "parsed",
        lambda card: card["url"].isNotNull() & card["format"].contains(game_format),
    )
    cards = F.transform(
        matching_cards,
        lambda card: card.withField("results_url", results_url(card["url"])),
    )
    return parsed_pages.select(
        F.col("url").alias("resources_url"), cards.alias("cards")
    )


def join_event_resources(
    event_pages: DataFrame, site: str, game_format: str
) -> DataFrame:
    """Join each calendar event to its ``resources_url`` (null if missing) and that page's ``cards``.

    Both left joins match at most one row per page, so a missing page loses only its own links.
    """
    events = calendar_events(parse_month_sections(event_pages, site))
    events_with_links = events.join(
        parse_resources_links(event_pages), "event_url", "left"
    )
    event_resources = events_with_links.join(
        parse_resources_pages(event_pages, game_format), "resources_url", "left"
    )
    return event_resources.select(
        *events.columns, "resources_url", F.coalesce("cards", F.array()).alias("cards")
    )


def build_event_catalogue(event_resources: DataFrame) -> DataFrame:
    """Return the events that have a resources page, each with its ``tournaments``."""
    tournaments = F.transform("cards", lambda card: card.dropFields("card_no"))
    return (
        event_resources.filter("resources_url IS NOT NULL")
        .withColumn("tournaments", tournaments)
        .drop("cards")
    )


def tournament_links(event_resources: DataFrame, as_of: date) -> DataFrame:
    """Return one row per event and tournament, with the event's ``status`` and the tournament's ``results_url``."""
    links = with_status(event_resources, as_of).select(
        *EVENT_KEY, "status", F.inline("cards")
    )
    return links.select(*EVENT_KEY, "card_no", "status", "results_url")


def tournament_dates(event_pages: DataFrame, site: str) -> DataFrame:
    """The earliest ``event_date`` under which the calendars lead to each ``tournament_url``, of any format."""
    dated_events = join_event_resources(event_pages, site, game_format="").withColumn(
        "day", event_date(F.col("dates"))
    )
    links = dated_events.select(
        "day", F.explode("cards.results_url").alias("tournament_url")
    )
    return links.groupBy("tournament_url").agg(F.min("day").alias("event_date"))


def status_counts(event_resources: DataFrame, as_of: date) -> DataFrame:
    """Count the events that have a resources page, and their tournament links, by past or upcoming status."""
    link_count = F.size("tournaments")
    return (
        with_status(build_event_catalogue(event_resources), as_of)
        .groupBy("status")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(link_count == 0).alias("without_links"),
            F.sum(link_count).alias("link_count"),
        )
    )


def _parse_pages(
    event_pages: DataFrame,
    kind: str,
    parser: Callable[[HtmlPage], object],
    result_type: str,
) -> DataFrame:
    """Parse the pages whose latest successful fetch is of the given kind, ignoring earlier fetches."""
    matches_kind = F.col("kind") == kind
    latest_fetches = (
        pages.get_latest_fetches(event_pages, "kind")
        .filter(matches_kind)
        .select("url", "fetch_id")
    )
    return pages.parse(
        pages.with_html(latest_fetches, event_pages.filter(matches_kind)),
        parser,
        result_type,
    )


def _card_link(page: HtmlPage, card: int | None) -> str | None:
    return resolve_link(
        page.url, page.attribute(page.find(card, "a", LINK_CLASS), "href")
    )


def _extract_resources_link(page: HtmlPage) -> str | None:
    headings = (
        node
        for node in page.find_all(ROOT, "h5")
        if RESOURCES_HEADING in page.sole_text(node)
    )
    return _card_link(page, page.enclosing(next(headings, None), "div", CARD_CLASS))


def _extract_cards(page: HtmlPage) -> list[tuple]:
    def extract_tournament(card: int) -> tuple:
        name_node = page.find(card, "h5", NAME_CLASS)
        format_node = page.find(card, "p", FORMAT_CLASS)
        return page.text(name_node), page.text(format_node), _card_link(page, card)

    return [
        (card_no, *extract_tournament(card))
        for card_no, card in enumerate(page.find_all(ROOT, "div", CARD_CLASS), 1)
    ]
