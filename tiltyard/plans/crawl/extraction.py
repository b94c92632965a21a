"""Parse crawled round and deck pages into structured tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import archiving, deck_pages, events, pages, rounds
from tiltyard.plans.run import JobRun
from tiltyard.sinks.filesystem import entries, make_folder, publish
from tiltyard.sinks.formats import write_parquet
from tiltyard.sinks.scratch import make_scratch_path, temporary_tables


def current_round_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the fetch history to the latest page per round, with counts of attempts and failures.

    Writes the HTML of those pages to the ``current_round_pages`` table.
    """
    with JobRun(spark, "current_round_pages", data_dir, output_dir) as run:
        round_pages = run.read("round_pages")
        run.export(
            "current_round_pages",
            rounds.get_latest_round_pages(round_pages),
            write_parquet,
        )
    summary = rounds.with_round_key(
        pages.summarize_fetches(rounds.filter_round_pages(round_pages))
    )
    return summary.select(
        *rounds.ROUND_KEY, "fetches", "failures", "fetch_id", "fetched_at"
    )


def extract_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    on_malformed: rounds.OnMalformed = rounds.OnMalformed.SKIP_ROW,
) -> DataFrame:
    """Parse the latest round pages into matches with players, heroes, decklist links and winner.

    Writes matches to the ``matches`` table and malformed rows to ``quarantine``.
    """
    with JobRun(
        spark,
        "extract_matches",
        data_dir,
        output_dir,
        site=site,
        on_malformed=on_malformed,
    ) as run:
        result_rows = run.store(
            "steps/result_rows",
            rounds.extract_result_rows(run.read("round_pages"), site),
        )
        run.export("quarantine/malformed_rows", rounds.filter_malformed(result_rows))
        return run.store(
            "matches",
            rounds.matches(result_rows, on_malformed).select(*rounds.MATCH_COLUMNS),
        )


def rejected_match_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rejected result rows with their rejection reason, to help detect changes in the site's markup.

    Writes the ``rejected_rows`` table, which also includes each row's ``fetch_id``.
    """
    with JobRun(spark, "rejected_match_rows", data_dir, output_dir) as run:
        result_rows = rounds.extract_result_rows(run.read("round_pages"), DEFAULT_SITE)
        return run.store("rejected_rows", rounds.rejected(result_rows)).drop("fetch_id")


def extract_deck_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the latest deck pages into cards by section, with quantity and images.

    Writes one nested record per deck to the ``decks`` table, and rejected decks to ``quarantine``.
    """
    with JobRun(spark, "extract_deck_cards", data_dir, output_dir) as run:
        decks = run.store(
            "steps/parsed_decks", deck_pages.parse_decks(run.read("deck_pages"))
        )
        run.export("decks", deck_pages.filter_valid_decks(decks), write_parquet)
        run.export("quarantine/rejected_decks", deck_pages.rejected(decks))
    return deck_pages.explode_cards(decks)


def archive_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ids_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Build the ``match_log`` and ``deck_lists`` tables from the crawled pages, and return ``match_log``.

    The output directory can then be used as ``data_dir`` for the archive queries and models. Match dates come from
    the calendars, and malformed rows are quarantined. Tournament IDs come from an append-only table in ``ids_dir``,
    by default ``tournament_ids`` under the output directory. Reuse it across crawls to keep match IDs stable.
    """
    output_dir = output_dir or make_scratch_path(spark, "archive_crawl")
    with JobRun(
        spark, "archive_crawl", data_dir, output_dir, site=site, ids_dir=ids_dir
    ) as run:
        decks = deck_pages.parse_decks(run.read("deck_pages"))
        run.export("deck_lists.parquet", archiving.to_deck_lists(decks), write_parquet)
        latest_pages = rounds.get_latest_round_pages(
            run.read("round_pages")
        ).withColumn("scraped_at", F.col("fetched_at"))
        result_rows = run.store(
            "steps/result_rows",
            rounds.explode_result_rows(rounds.parse_rounds(latest_pages, site)),
        )
        run.export("quarantine/malformed_rows", rounds.filter_malformed(result_rows))
        tournament_ids = _register_tournaments(
            result_rows, ids_dir or f"{output_dir}/tournament_ids"
        )
        dates = events.tournament_dates(run.read("event_pages"), site)
        return run.store_result(
            "match_log.parquet",
            archiving.as_match_log,
            rounds.matches(result_rows),
            tournament_ids,
            dates,
        )


def _register_tournaments(tournaments: DataFrame, folder: str) -> DataFrame:
    spark = tournaments.sparkSession

    def read_tournament_ids() -> DataFrame:
        return spark.read.schema(archiving.TOURNAMENT_IDS_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )

    make_folder(spark, folder)
    with temporary_tables(spark):
        new_ids = archiving.assign_tournament_ids(tournaments, read_tournament_ids())
        publish(
            spark,
            f"{folder}/added-{len(entries(spark, folder)):06d}",
            new_ids.write.parquet,
        )
    return read_tournament_ids()
