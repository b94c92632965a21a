"""The input tables and their schemas. Table ``name`` is stored as the Parquet file or directory ``name.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

_MATCH_SCHEMA = (
    "match_id bigint, tournament_id bigint, tournament string, round_num int, row_idx int, "
    "p1_name string, p1_hero string, p1_deck string, p2_name string, p2_hero string, p2_deck string, "
    "winner string, played_at timestamp, scraped_at timestamp"
)
_FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, status int, html string"
)

SCHEMAS = {
    "match_log": _MATCH_SCHEMA,
    "match_rescrapes": f"rescrape_id bigint, {_MATCH_SCHEMA}",
    "deck_lists": "decklist_url string, cards array<struct<section: string, card: string, quantity: string>>",
    "round_pages": _FETCH_SCHEMA,
    "deck_pages": _FETCH_SCHEMA,
    "event_pages": "fetch_id bigint, url string, kind string, fetched_at timestamp, status int, html string",
    "link_lists": "list_id bigint, body string",
    "hero_sheets": "sheet_id bigint, body string",
    "matchup_sheets": "sheet_id bigint, body string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, including files in its subdirectories."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source requires a directory unless given a glob pattern, which also works for single files.
    glob_pattern = re.sub(r"[^/]+\Z", r"{\g<0>}", table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern, recursiveFileLookup=True)
