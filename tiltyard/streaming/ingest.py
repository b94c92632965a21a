"""Streaming jobs that incrementally ingest pages and matches into match and decklist tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import decklists, pages, rounds
from tiltyard.operators.matches import MATCH_FIELDS, explode_sides
from tiltyard.sinks.filesystem import publish
from tiltyard.sinks.formats import write_csv
from tiltyard.sinks.scratch import materialize
from tiltyard.streaming.run import FILES_PER_BATCH, StreamRun

_RESULT_ROW = ", ".join(
    ["row_idx: int", "reason: string", *(f"{name}: string" for name in MATCH_FIELDS)]
)
_ROUNDS = f"tournament_url string, round_num int, fetched_at timestamp, fetch_id bigint, rows array<struct<{_RESULT_ROW}>>"
_CATALOGUE = "player string, hero string, decklist_url string, last_match_id bigint, tournament string, card_lines int"


def deduplicate_match_stream(matches: DataFrame) -> DataFrame:
    """Deduplicate a match stream by ``match_id``, however late the duplicates arrive.

    Spark shuffles every duplicate to the task that holds the match's state. Duplicates within an Arrow batch are
    dropped before the shuffle, so a frequently redelivered match does not cause skew. Structured Streaming has no
    built-in map-side deduplication, so this uses an Arrow UDF and sends only the ids to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return matches.filter(
        is_first_occurrence.asNondeterministic()("match_id")
    ).dropDuplicates(["match_id"])


def stream_match_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming matches and append them to the ``matches`` table exactly once."""
    with StreamRun(
        spark, "stream_match_dedup", data_dir, output_dir, files_per_batch, every
    ) as run:
        read_matches = run.append(
            "matches", deduplicate_match_stream(run.read("match_log"))
        )
    return read_matches()


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Parse incoming live coverage round pages into matches, replacing the whole round on a newer fetch.

    The ``rounds`` table has one record per round, so a round is replaced even if the new fetch has no matches.
    Only fetches newer than the stored one are parsed, and their malformed rows are quarantined.
    """
    with StreamRun(
        spark, "stream_page_ingest", data_dir, output_dir, files_per_batch, every
    ) as run:
        rounds_table = run.table(
            "rounds", rounds.ROUND_KEY, StructType.fromDDL(_ROUNDS)
        )

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_fetches = materialize(
                rounds.with_round_key(pages.get_latest_fetches(batch_df)), spark
            )
            newer_fetches = rounds_table.newer(
                latest_fetches, ["fetched_at", "fetch_id"]
            ).drop("stored")
            rounds_table.upsert(
                batch_id,
                rounds.parse_rounds(pages.with_html(newer_fetches, batch_df), site),
            )
            malformed_rows = rounds.filter_malformed(
                rounds.explode_result_rows(rounds_table.changes(batch_id))
            )
            quarantine_path = f"{run.folder}/quarantine/malformed_rows/batch={batch_id}"
            publish(
                spark,
                quarantine_path,
                lambda staging_path: write_csv(malformed_rows, staging_path),
            )

        run.for_each_batch(
            "rounds",
            rounds.filter_round_pages(run.read("round_pages")).filter(
                pages.is_successful()
            ),
            ingest_batch,
        )
    matches = rounds.matches(rounds.explode_result_rows(rounds_table.read()))
    return matches.select(
        *rounds.ROUND_KEY, "row_idx", "fetch_id", *MATCH_FIELDS, "winning_hero"
    )


def stream_decklist_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert published decklists and their card line counts into the ``catalogue`` table as matches arrive.

    Each entry takes its tournament from the match with the highest ``match_id``, regardless of arrival order. The
    state store tracks that match for every entry, so a micro-batch never reads the catalogue.
    """
    with StreamRun(
        spark, "stream_decklist_catalogue", data_dir, output_dir, files_per_batch, every
    ) as run:
        catalogue_table = run.table(
            "catalogue", decklists.ENTRY_COLUMNS, StructType.fromDDL(_CATALOGUE)
        )
        lengths_table = run.derived_table(
            "deck_lengths", ["decklist_url"], "deck_lists", decklists.deck_lengths
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df, spark)
            catalogue_table.upsert(
                batch_id,
                decklists.with_card_lines(batch_df, lengths_table.read(batch_df)),
            )

        published_decklists = decklists.filter_published(
            explode_sides(run.read("match_log"))
        )
        entries = published_decklists.groupBy(*decklists.ENTRY_COLUMNS).agg(
            F.max("match_id").alias("last_match_id"),
            F.max_by("tournament", "match_id").alias("tournament"),
        )
        run.for_each_batch("catalogue", entries, upsert_batch)
    return catalogue_table.read()
