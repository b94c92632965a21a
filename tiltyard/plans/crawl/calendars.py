"""Discover tournaments from the site's calendars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import DEFAULT_AS_OF
from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import events, ranking, rounds, stats
from tiltyard.operators.events import DEFAULT_FORMAT
from tiltyard.operators.matches import match_results
from tiltyard.plans.crawl.loading import load_until_cutoff
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.formats import write_lines
from tiltyard.sources.tables import read_table


def calendar_events(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Extract the events from every month section of the calendar pages."""
    return events.calendar_events(
        events.parse_month_sections(read_table(spark, data_dir, "event_pages"), site)
    )


def events_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event cards under each month heading, across all calendars."""
    return events.cards_per_month(
        events.parse_month_sections(
            read_table(spark, data_dir, "event_pages"), DEFAULT_SITE
        )
    )


def event_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Parse each event's date from free text and classify the event as past or upcoming."""
    events_with_status = events.with_status(calendar_events(spark, data_dir), as_of)
    return events_with_status.select(*events.EVENT_KEY, "dates", "event_date", "status")


def resources_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link from each event page to its pairings and results page."""
    return events.parse_resources_links(read_table(spark, data_dir, "event_pages"))


def tournament_cards(
    spark: SparkSession, data_dir: str, game_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Extract the tournaments matching ``game_format`` from the resources pages, with their result links."""
    resources = events.parse_resources_pages(
        read_table(spark, data_dir, "event_pages"), game_format
    )
    return resources.select("resources_url", F.inline("cards"))


def event_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    game_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Build one nested record per event with its tournaments, and write the result to the ``events`` table."""
    with JobRun(
        spark,
        "event_catalogue",
        data_dir,
        output_dir,
        site=site,
        game_format=game_format,
    ) as run:
        return run.store(
            "events",
            events.build_event_catalogue(
                events.join_event_resources(run.read("event_pages"), site, game_format)
            ),
        )


def event_status_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    site: str = DEFAULT_SITE,
    game_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Count past and upcoming events and their tournament links."""
    event_resources = events.join_event_resources(
        read_table(spark, data_dir, "event_pages"), site, game_format
    )
    return events.status_counts(event_resources, as_of)


def calendar_links_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    site: str = DEFAULT_SITE,
    game_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Build separate lists of result links for past and upcoming tournaments from the calendar pages.

    Writes both lists as text, one URL per line, and returns every link with its source event.
    """
    with JobRun(
        spark,
        "calendar_links",
        data_dir,
        output_dir,
        as_of=as_of,
        site=site,
        game_format=game_format,
    ) as run:
        return _discover_links(run, as_of, site, game_format)


def calendar_to_matchups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    site: str = DEFAULT_SITE,
    game_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Run the end-to-end pipeline: discover past tournaments, load their results and aggregate their matchups.

    Writes the link lists, the combined ``matches`` and the ``hero_matchups``, and reports links without matches.
    """
    settings = {"as_of": as_of, "site": site, "game_format": game_format}
    with JobRun(spark, "calendar_to_matchups", data_dir, output_dir, **settings) as run:
        past_links = _discover_links(run, **settings).filter("status = 'past'")
        tournaments = past_links.select(
            F.col("results_url").alias("tournament_url")
        ).distinct()
        matches, coverage = load_until_cutoff(
            run, tournaments, site, rounds.DEFAULT_MAX_EMPTY_ROUNDS
        )
        run.export(
            "reports/links_without_matches",
            coverage.filter("match_count = 0").select("tournament_url"),
        )
        run.export(
            "matches",
            headers.with_headers(
                match_results(matches), headers.MATCH_RESULTS, "tournament_url"
            ),
        )
        matchups = run.store("steps/hero_matchups", stats.hero_matchups(matches))
        run.export(
            "hero_matchups", headers.with_headers(matchups, headers.HERO_MATCHUPS)
        )
    return matchups.withColumn("polarized", ranking.is_polarized())


def _discover_links(run: JobRun, as_of: date, site: str, game_format: str) -> DataFrame:
    event_resources = run.store(
        "steps/events",
        events.join_event_resources(run.read("event_pages"), site, game_format),
    )
    links = events.tournament_links(event_resources, as_of)
    for status in ("past", "upcoming"):
        run.export(
            f"tournament_links_{status}",
            links.filter(F.col("status") == status).select("results_url"),
            write_lines,
        )
    run.export(
        "reports/events_without_resources",
        event_resources.filter("resources_url IS NULL").drop("resources_url", "cards"),
    )
    run.export("reports/event_counts", events.status_counts(event_resources, as_of))
    return links
