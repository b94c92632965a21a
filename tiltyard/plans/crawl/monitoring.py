"""Monitor a crawl: link validity, progress and changes to published results."""

from pyspark.sql import DataFrame, SparkSession

from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import crawl, links, rounds
from tiltyard.plans.run import JobRun
from tiltyard.sinks.formats import write_lines
from tiltyard.sources.tables import read_table


def validate_links(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Repair and validate every listed tournament link, and derive the tournament's title."""
    return links.validate(
        read_table(spark, data_dir, "link_lists"),
        read_table(spark, data_dir, "round_pages"),
        site,
    )


def accepted_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per round and flag the rounds reached with a cutoff of one or three consecutive empty rounds."""
    reached_cols = [
        rounds.is_before_cutoff(empty_rounds).alias(f"reached_gap{empty_rounds}")
        for empty_rounds in (1, 3)
    ]
    return _count_matches_per_round(read_table(spark, data_dir, "round_pages")).select(
        *rounds.ROUND_KEY, "match_count", *reached_cols
    )


def crawl_summary(
    spark: SparkSession,
    data_dir: str,
    empty_rounds: int = rounds.DEFAULT_MAX_EMPTY_ROUNDS,
) -> DataFrame:
    """Summarize each crawled tournament's rounds and matches, and the matches excluded by the empty-round cutoff."""
    round_pages = read_table(spark, data_dir, "round_pages")
    tournaments = (
        rounds.with_round_key(rounds.filter_round_pages(round_pages))
        .select("tournament_url")
        .distinct()
    )
    return rounds.compute_coverage(
        tournaments, _count_matches_per_round(round_pages), empty_rounds
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return the round and deck pages that an interrupted crawl still has to fetch or retry.

    Writes ``frontier_urls`` with one URL per line.
    """
    with JobRun(spark, "crawl_frontier", data_dir, output_dir, site=site) as run:
        tournaments = links.well_formed_tournaments(run.read("link_lists"), site)
        page_tables = run.read("round_pages"), run.read("deck_pages")
        frontier = run.store_result(
            "frontier", crawl.frontier, tournaments, *page_tables, site
        )
        run.export("frontier_urls", frontier.select("url"), write_lines)
    return frontier


def result_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to published results between fetches of the same round page."""
    return crawl.result_changes(
        read_table(spark, data_dir, "round_pages"), DEFAULT_SITE
    )


def _count_matches_per_round(round_pages: DataFrame) -> DataFrame:
    return rounds.count_matches_per_round(
        rounds.matches(rounds.extract_result_rows(round_pages, DEFAULT_SITE))
    )
