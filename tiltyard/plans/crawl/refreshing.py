"""Incrementally refresh the result tables of ongoing tournaments.

    results/000000, 000001, ...   versions: the result files of the tournaments updated in each version
    refreshes/<since>-<digest>/   one directory per refresh: ``due_urls``, ``rounds`` and ``quarantine``

Each version (the ``edition`` column) is committed atomically, with a manifest of its tournaments and their match
digests. A tournament's current files are in the latest version that lists it; ``read_result_table`` combines them.
"""

import hashlib
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import utc_instant
from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import crawl, links, rounds
from tiltyard.plans.crawl.fetching import PageTables, resolve_link_lists
from tiltyard.plans.crawl.result_tables import export_results
from tiltyard.plans.run import JobRun
from tiltyard.sinks import headers
from tiltyard.sinks.filesystem import entries, fingerprint, publish
from tiltyard.sinks.formats import read_csv, write_lines
from tiltyard.sinks.keyed_table import get_latest_records
from tiltyard.sinks.scratch import (
    materialize,
    materialize_and_measure,
    make_scratch_path,
)
from tiltyard.sources.site import Fetcher, HttpFetcher
from tiltyard.sources.tables import table_path

_LISTED = "tournament_url string, digest string, edition string"


def tournament_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tournaments: Sequence[str] | None = None,
    since: datetime | None = None,
    fetch: bool = False,
    site: str = DEFAULT_SITE,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Refresh the result tables for one or more results links, updating only the tournaments whose matches changed.

    ``tournaments`` defaults to those of all link lists, and ``since`` to now. Rounds with no response at or after
    ``since`` are due: their URLs are written, and with ``fetch`` they are first fetched into ``data_dir``. The first run
    also stores a snapshot of the tables before ``since``. Returns every target round with its old and new matches.
    """
    base_dir = str(output_dir or make_scratch_path(spark, "tournament_refresh"))
    since = since or datetime.now(UTC)
    link_lists = resolve_link_lists(spark, data_dir, tournaments)
    if fetch:
        PageTables(spark, data_dir, site, fetcher or HttpFetcher(), since).fetch_rounds(
            link_lists
        )

    input_tables = (
        ["round_pages"] if tournaments is not None else ["round_pages", "link_lists"]
    )
    run_key = repr(
        [
            tournaments,
            since,
            site,
            *(fingerprint(spark, table_path(data_dir, name)) for name in input_tables),
        ]
    )
    run_dir = f"{base_dir}/refreshes/{since:%Y%m%dT%H%M%S}-{hashlib.sha256(run_key.encode()).hexdigest()[:12]}"
    with JobRun(spark, "tournament_refresh", data_dir, run_dir) as run:
        round_pages = run.read("round_pages")
        validated_links = run.store(
            "steps/links", links.validate(link_lists, round_pages, site)
        )
        run.export(
            "quarantine/refused_links",
            validated_links.filter("verdict != 'ok'").drop("tournament"),
        )
        valid_tournaments = links.with_title(
            links.tournaments(validated_links.filter("verdict = 'ok'"))
        )
        round_versions = run.store(
            "steps/rounds",
            crawl.parse_old_and_new_rounds(
                valid_tournaments, round_pages, utc_instant(since), site
            ),
        )
        run.export(
            "quarantine/malformed_rows",
            rounds.filter_malformed(rounds.explode_result_rows(round_versions)),
        )
        round_states = run.store(
            "rounds",
            crawl.round_states(
                valid_tournaments, round_versions, round_pages, utc_instant(since)
            ),
        )
        run.export("due_urls", round_states.filter("due").select("url"), write_lines)

        if not entries(spark, f"{base_dir}/results"):
            _upsert_changed_tournaments(
                f"{base_dir}/results",
                valid_tournaments,
                round_versions.filter("is_old"),
            )
        _upsert_changed_tournaments(
            f"{base_dir}/results", valid_tournaments, round_versions.filter("is_new")
        )
    return round_states.drop("url")


def read_result_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The current rows, as text, of a table that ``tournament_refresh_job`` keeps, such as ``3_hero_stats``."""
    results_dir = f"{output_dir}/results"
    df = read_csv(
        spark,
        [f"{results_dir}/{version}/{name}" for version in entries(spark, results_dir)],
    )
    latest_df = _get_latest_versions(spark, results_dir)
    url_col = df[
        (
            "tournament_url"
            if name == "decklists"
            else headers.SCOPE_HEADERS["tournament_url"]
        )
    ]
    version_col = F.element_at(
        F.split(df.metadataColumn("_metadata")["file_path"], "/"), -3
    )
    return df.join(
        latest_df,
        (url_col == latest_df["tournament_url"])
        & (version_col == latest_df["edition"]),
        "left_semi",
    )


def _get_latest_versions(spark: SparkSession, results: str) -> DataFrame:
    manifests = spark.read.schema(_LISTED).parquet(
        *(f"{results}/{name}/tournaments" for name in entries(spark, results))
    )
    return get_latest_records(manifests, ["tournament_url"], ["edition"])


def _upsert_changed_tournaments(
    results: str, tournaments: DataFrame, pages: DataFrame
) -> None:
    """Commit a new version with the tournaments whose matches in ``pages`` differ from the stored ones, if any."""
    spark = tournaments.sparkSession
    version = len(entries(spark, results))
    reachable_rounds = crawl.get_reachable_rounds(pages)
    digest = F.sha2(
        F.to_json(F.sort_array(F.collect_list(F.struct("round_num", "digest")))), 256
    ).alias("digest")
    digests_df = tournaments.join(
        reachable_rounds.groupBy("tournament_url").agg(digest), "tournament_url", "left"
    ).fillna("")
    changed_df = digests_df.join(
        _get_latest_versions(spark, results), ["tournament_url", "digest"], "left_anti"
    )
    updates_df, metrics = materialize_and_measure(changed_df, count=F.count("*"))

    def write_version(staging_dir: str) -> None:
        updated_pages = pages.join(
            reachable_rounds.join(updates_df, "tournament_url", "left_semi"),
            list(rounds.ROUND_KEY),
            "left_semi",
        )
        with JobRun(spark, "tournament_results", results, staging_dir) as run:
            run.store(
                "tournaments", updates_df.withColumn("edition", F.lit(f"{version:06d}"))
            )
            export_results(
                run,
                materialize(rounds.matches(rounds.explode_result_rows(updated_pages))),
            )

    if metrics["count"] or not version:
        publish(spark, f"{results}/{version:06d}", write_version)
