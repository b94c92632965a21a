"""Parse round pages into matches and rejected rows, and apply each tournament's empty-round cutoff."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.functions import urls
from tiltyard.functions.markup import ROOT, HtmlPage
from tiltyard.functions.text import strip
from tiltyard.operators import pages
from tiltyard.operators.matches import MATCH_FIELDS, winning_hero

# CSS classes and decklist link text used on the site's round pages.
ROW_CLASS = "tournament-coverage__row--results"
PLAYER_CLASS = "tournament-coverage__player"
WINNER_CLASS = "tournament-coverage__player--winner"
HERO_CLASS = "tournament-coverage__player-hero-and-deck"
DECK_LINK_TEXT = "View decklist"

ROUND_KEY = ("tournament_url", "round_num")
MATCH_COLUMNS = (*ROUND_KEY, "row_idx", *MATCH_FIELDS, "winning_hero")
MALFORMED_REASONS = ("no_name", "no_hero")
DEFAULT_MAX_EMPTY_ROUNDS = 3

_SEATS_SCHEMA = (
    "array<array<struct<name: string, hero: string, href: string, won: boolean>>>"
)


class OnMalformed(StrEnum):
    """How to handle a row with a missing name or hero element."""

    SKIP_ROW = "skip_row"
    SKIP_ROUND = "skip_round"
    FAIL = "fail"


def filter_round_pages(round_pages: DataFrame) -> DataFrame:
    """Keep fetches whose URL is a round URL."""
    return round_pages.filter(urls.is_round_url(F.col("url")))


def with_round_key(fetches: DataFrame) -> DataFrame:
    """Add the ``tournament_url`` and ``round_num`` of a round's ``url``."""
    return fetches.withColumns(urls.parse_round_url(F.col("url")))


def get_latest_round_pages(
    round_pages: DataFrame, tournaments: DataFrame | None = None
) -> DataFrame:
    """Return the latest successful fetch of each round with its HTML.

    If given, ``tournaments`` has one row per ``tournament_url`` to include. Its other columns are joined
    to the rounds, and pages from other tournaments are filtered out before parsing.
    """
    fetches = with_round_key(pages.get_latest_fetches(filter_round_pages(round_pages)))
    return pages.with_html(
        fetches if tournaments is None else fetches.join(tournaments, "tournament_url"),
        round_pages,
    )


def parse_rounds(
    rounds: DataFrame, site: str, keep_link_text: bool = False
) -> DataFrame:
    """Replace ``html`` with ``rows``, an array of result rows that each hold a match or a rejection ``reason``.

    ``keep_link_text`` keeps the decklist link text in the hero name, matching the legacy file format.
    """

    def build_seat_fields(prefix: str, seat: Column) -> list[Column]:
        hero = (
            seat["hero"]
            if keep_link_text
            else strip(F.replace(seat["hero"], F.lit(DECK_LINK_TEXT)))
        )
        deck_url = F.concat(F.lit(site), seat["href"])
        return [
            seat["name"].alias(f"{prefix}_name"),
            hero.alias(f"{prefix}_hero"),
            deck_url.alias(f"{prefix}_deck"),
        ]

    def build_result_row(seats: Column, index: Column) -> Column:
        p1, p2 = F.get(seats, 0), F.get(seats, 1)
        reason = (
            F.when(p2.isNull(), "too_few_players")
            .when(p1["name"].isNull() | p2["name"].isNull(), "no_name")
            .when(p1["hero"].isNull() | p2["hero"].isNull(), "no_hero")
        )
        winner = F.when(p1["won"], p1["name"]).when(p2["won"], p2["name"])
        fields = [
            *build_seat_fields("p1", p1),
            *build_seat_fields("p2", p2),
            winner.alias("winner"),
        ]
        return F.struct((index + 1).alias("row_idx"), reason.alias("reason"), *fields)

    return (
        pages.parse(rounds, _parse_seats, _SEATS_SCHEMA)
        .withColumn("rows", F.transform("parsed", build_result_row))
        .drop("parsed")
    )


def explode_result_rows(parsed_rounds: DataFrame) -> DataFrame:
    """One row per result row, with ``winning_hero`` and whether its round has a malformed row."""
    has_malformed = F.exists(
        "rows", lambda row: row["reason"].isin(*MALFORMED_REASONS)
    ).eqNullSafe(True)
    flagged_rounds = parsed_rounds.withColumn("round_is_malformed", has_malformed)
    return (
        flagged_rounds.select("*", F.inline("rows"))
        .drop("rows", "url", "fetched_at")
        .withColumn("winning_hero", winning_hero())
    )


def extract_result_rows(
    round_pages: DataFrame,
    site: str,
    tournaments: DataFrame | None = None,
    keep_link_text: bool = False,
) -> DataFrame:
    """Extract all result rows from the latest round pages, optionally limited to the given tournaments."""
    return explode_result_rows(
        parse_rounds(
            get_latest_round_pages(round_pages, tournaments), site, keep_link_text
        )
    )


def matches(
    result_rows: DataFrame, on_malformed: OnMalformed = OnMalformed.SKIP_ROW
) -> DataFrame:
    """Return the result rows that are valid matches, handling malformed rows according to ``on_malformed``."""
    is_match = F.col("reason").isNull()
    error_message = F.concat(
        F.lit("malformed result row on "), urls.round_url(*map(F.col, ROUND_KEY))
    )
    conditions = {
        OnMalformed.SKIP_ROW: is_match,
        OnMalformed.SKIP_ROUND: is_match & ~F.col("round_is_malformed"),
        OnMalformed.FAIL: F.when(
            F.col("round_is_malformed"), F.raise_error(error_message)
        ).otherwise(is_match),
    }
    return result_rows.filter(conditions[OnMalformed(on_malformed)]).drop(
        "reason", "round_is_malformed"
    )


def rejected(result_rows: DataFrame) -> DataFrame:
    """Return the result rows that are not valid matches, with their ``reason`` and source ``fetch_id``."""
    return result_rows.filter("reason IS NOT NULL").select(
        *ROUND_KEY, "row_idx", "reason", "fetch_id"
    )


def filter_malformed(result_rows: DataFrame) -> DataFrame:
    """Keep rejected rows that indicate broken markup, as opposed to header or single-player rows."""
    return rejected(result_rows).filter(F.col("reason").isin(*MALFORMED_REASONS))


def get_dropped_rounds(result_rows: DataFrame) -> DataFrame:
    """Return the rounds dropped by ``OnMalformed.SKIP_ROUND``, with malformed row and lost match counts."""
    return (
        result_rows.filter("round_is_malformed")
        .groupBy(*ROUND_KEY, "fetch_id")
        .agg(
            F.count_if(F.col("reason").isin(*MALFORMED_REASONS)).alias(
                "malformed_rows"
            ),
            F.count_if(F.col("reason").isNull()).alias("lost_matches"),
        )
    )


def count_matches_per_round(parsed_matches: DataFrame) -> DataFrame:
    """Return each non-empty round's ``match_count`` and the ``longest_gap`` of consecutive empty rounds before it."""
    return with_longest_gap(
        parsed_matches.groupBy(*ROUND_KEY).agg(F.count("*").alias("match_count"))
    )


def with_longest_gap(round_counts: DataFrame) -> DataFrame:
    """Add ``longest_gap`` to a table with one row per non-empty round."""
    # Each tournament's window partition has at most MAX_ROUND rows, regardless of its match count.
    round_window = Window.partitionBy("tournament_url").orderBy("round_num")
    gaps = round_counts.withColumn(
        "gap", F.col("round_num") - F.lag("round_num", 1, 0).over(round_window) - 1
    )
    return gaps.withColumn("longest_gap", F.max("gap").over(round_window)).drop("gap")


def is_before_cutoff(max_empty_rounds: int = DEFAULT_MAX_EMPTY_ROUNDS) -> Column:
    """Check whether a ``count_matches_per_round`` row precedes any ``max_empty_rounds`` consecutive empty rounds."""
    return F.col("longest_gap") < max_empty_rounds


def filter_before_cutoff(
    parsed_matches: DataFrame,
    round_counts: DataFrame,
    max_empty_rounds: int = DEFAULT_MAX_EMPTY_ROUNDS,
) -> DataFrame:
    """Keep matches from rounds before the empty-round cutoff."""
    return parsed_matches.join(
        round_counts.filter(is_before_cutoff(max_empty_rounds)),
        list(ROUND_KEY),
        "left_semi",
    )


def compute_coverage(
    tournaments: DataFrame,
    round_counts: DataFrame,
    max_empty_rounds: int = DEFAULT_MAX_EMPTY_ROUNDS,
) -> DataFrame:
    """Add each tournament's round and match counts before the cutoff, and the number of matches missed after it."""
    before_cutoff = is_before_cutoff(max_empty_rounds)
    totals = round_counts.groupBy("tournament_url").agg(
        F.count_if(before_cutoff).alias("rounds_found"),
        F.sum(F.when(before_cutoff, F.col("match_count"))).alias("match_count"),
        F.max(F.when(before_cutoff, F.col("round_num"))).alias("last_round"),
        F.sum(F.when(~before_cutoff, F.col("match_count"))).alias("missed_matches"),
    )
    coverage = tournaments.join(totals, "tournament_url", "left")
    return coverage.fillna(0, ["rounds_found", "match_count", "missed_matches"])


def _parse_seats(page: HtmlPage) -> list[list[tuple]]:
    """Extract the raw fields of the first two players in each result row."""

    def parse_seat(player_node: int) -> tuple:
        hero_node = page.find(player_node, "div", HERO_CLASS)
        hrefs = [
            href
            for link in page.find_all(hero_node, "a")
            if (href := page.attribute(link, "href")) is not None
        ]
        name = page.compact_text(page.find(player_node, "span"))
        return (
            name,
            page.compact_text(hero_node),
            hrefs[0] if hrefs else None,
            page.has_class(player_node, WINNER_CLASS),
        )

    rows = page.find_all(ROOT, "div", ROW_CLASS)
    return [
        [
            parse_seat(player_node)
            for player_node in page.find_all(row, "div", PLAYER_CLASS)[:2]
        ]
        for row in rows
    ]
