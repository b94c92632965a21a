"""Crawl the site and ingest its pages into the page tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import utc_instant
from tiltyard.functions.urls import CALENDAR_PATH, DEFAULT_SITE
from tiltyard.operators import crawl, events, links, pages, rounds
from tiltyard.operators.ranking import with_global_row_number
from tiltyard.sinks.filesystem import entries, make_folder, publish
from tiltyard.sinks.scratch import (
    materialize,
    materialize_and_measure,
    temporary_tables,
)
from tiltyard.sources.site import Fetcher, HttpFetcher
from tiltyard.sources.tables import SCHEMAS, read_table, table_path

PAGES_PER_BATCH = 10_000
# The high bits of a fetch_id hold the batch number; this many low bits identify the fetch within its batch.
BATCH_SHIFT = 44


def fetch_site_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    site: str = DEFAULT_SITE,
    stale_before: datetime | None = None,
    tournaments: Sequence[str] | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
    fetcher: Fetcher | None = None,
    calendars: DataFrame | None = None,
) -> DataFrame:
    """Fetch the listed tournaments' rounds, their decks and the calendars into page tables in ``output_dir``.

    The crawl is breadth-first: each pass follows the links found by the previous one and writes its pages in
    batches. Reruns request only pending URLs, so they resume after an interruption, retry failures and pick up
    new links. Pages last fetched before ``stale_before`` are refetched.
    ``calendars`` holds the ``url`` of every calendar and defaults to the site's main calendar. If ``tournaments``
    is given as results links, only those tournaments' rounds and decks are fetched. Returns the fetch and failure
    counts for every stored URL.
    """
    tables = PageTables(
        spark, output_dir, site, fetcher or HttpFetcher(), stale_before, pages_per_batch
    )
    selected_tournaments = tables.fetch_rounds(
        resolve_link_lists(spark, data_dir, tournaments)
    )
    matches = rounds.matches(
        rounds.extract_result_rows(
            tables.read("round_pages"), site, selected_tournaments
        )
    )
    tables.fetch("deck_pages", crawl.deck_urls(matches))
    if tournaments is None:
        main_calendar = spark.createDataFrame([(site + CALENDAR_PATH,)], "url string")
        _fetch_events(tables, main_calendar if calendars is None else calendars)

    summaries = [
        pages.summarize_fetches(tables.read(name)).select(
            F.lit(name).alias("page_table"), "url", "fetches", "failures"
        )
        for name in ("round_pages", "deck_pages", "event_pages")
    ]
    return reduce(DataFrame.unionByName, summaries)


def resolve_link_lists(
    spark: SparkSession, folder: str, tournaments: Sequence[str] | None
) -> DataFrame:
    """Return ``tournaments`` as a single link list, or the ``link_lists`` table in ``folder`` if it is None."""
    if tournaments is None:
        return read_table(spark, folder, "link_lists")
    tournament_urls = [tournaments] if isinstance(tournaments, str) else tournaments
    return spark.createDataFrame(
        [(0, "\n".join(tournament_urls))], SCHEMAS["link_lists"]
    )


@dataclass(frozen=True)
class PageTables:
    """The page tables of one crawl. Each batch of fetches is stored in a subdirectory of its table."""

    spark: SparkSession
    folder: str
    site: str
    fetcher: Fetcher
    stale_before: datetime | None
    pages_per_batch: int = PAGES_PER_BATCH

    def read(self, table: str) -> DataFrame:
        """Read all fetches stored in ``table``."""
        make_folder(self.spark, table_path(self.folder, table))
        return read_table(self.spark, self.folder, table)

    def next_id(self, table: str) -> int:
        """Return the lower bound for future ``fetch_id`` values, which is greater than every stored ID."""
        return len(entries(self.spark, table_path(self.folder, table))) << BATCH_SHIFT

    def fetch(
        self, table: str, urls: DataFrame, kind: str | None = None
    ) -> DataFrame | None:
        """Fetch and store the on-site ``urls`` that are still pending. Return the new fetches, or None if there are none.

        Pending URLs are partitioned by batch once, so each batch reads only its own partition. A batch is a
        contiguous range of URLs, so a fetcher backed by a sorted mirror or cache scans only that range.
        """
        fresh_fetches = self.read(table)
        first_batch = self.next_id(table) >> BATCH_SHIFT
        paths = []
        if self.stale_before:
            fresh_fetches = fresh_fetches.filter(
                F.col("fetched_at") >= utc_instant(self.stale_before)
            )
        pending_urls = pages.get_pending_urls(
            urls.filter(F.col("url").startswith(f"{self.site}/")), fresh_fetches
        ).select("url")
        with temporary_tables(self.spark):
            pending, metrics = materialize_and_measure(pending_urls, count=F.count("*"))
            num_batches = math.ceil(metrics["count"] / self.pages_per_batch)
            if num_batches > 1:
                batch_col = first_batch + F.expr(
                    f"(number - 1) DIV {self.pages_per_batch}"
                )
                pending = with_global_row_number(pending, ["url"], "number").select(
                    "url", batch_col.alias("batch")
                )
                pending = materialize(
                    pending.hint("rebalance", "batch"), partition_by="batch"
                )
            else:
                pending = pending.withColumn("batch", F.lit(first_batch))
            for batch in range(first_batch, first_batch + num_batches):
                metadata_cols = {
                    "fetch_id": F.monotonically_increasing_id()
                    + (batch << BATCH_SHIFT),
                    "kind": F.lit(kind),
                }
                fetches = self.fetcher(
                    pending.filter(F.col("batch") == batch).select("url")
                ).withColumns(metadata_cols)
                paths.append(f"{table_path(self.folder, table)}/batch-{batch:06d}")
                publish(
                    self.spark,
                    paths[-1],
                    fetches.select(fresh_fetches.columns).write.parquet,
                )
        return (
            self.spark.read.schema(fresh_fetches.schema).parquet(*paths)
            if paths
            else None
        )

    def fetch_rounds(self, link_lists: DataFrame) -> DataFrame:
        """Fetch the first rounds, then look ahead from the last round with matches. Return the listed tournaments."""
        tournaments = links.well_formed_tournaments(link_lists, self.site)
        first_id = self.next_id("round_pages")
        fetched_pages = self.read("round_pages")
        while fetched_pages is not None:
            matches = rounds.matches(
                rounds.extract_result_rows(fetched_pages, self.site, tournaments)
            )
            last_rounds = matches.groupBy("tournament_url").agg(
                F.max("round_num").alias("last_round")
            )
            candidate_urls = crawl.round_urls(tournaments, F.lit(0)).union(
                crawl.round_urls(last_rounds, F.col("last_round"))
            )
            attempted = self.read("round_pages").filter(F.col("fetch_id") >= first_id)
            fetched_pages = self.fetch(
                "round_pages", candidate_urls.join(attempted, "url", "left_anti")
            )
        return tournaments


def _fetch_events(tables: PageTables, calendars: DataFrame) -> None:
    tables.fetch("event_pages", calendars, "calendar")
    calendar_events = events.calendar_events(
        events.parse_month_sections(tables.read("event_pages"), tables.site)
    )
    tables.fetch("event_pages", calendar_events.selectExpr("event_url AS url"), "event")
    resources_links = events.parse_resources_links(tables.read("event_pages"))
    tables.fetch(
        "event_pages", resources_links.selectExpr("resources_url AS url"), "resources"
    )
