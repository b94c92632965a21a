"""Input tables and shared column expressions for the operators in this package."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.operators import batches
from tiltyard.sinks.scratch import materialize_and_measure
from tiltyard.sources.tables import table_path

MAX_BROADCAST_KEYS = 1_000_000
ARROW_BATCH_SETTING = batches.ARROW_BATCH_SETTING
prefer_small_batches = batches.prefer_small_batches


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for operators that decode the text."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Return the null-safe join key ``key``, a struct of the document id and text hash."""
    return F.struct(document_id(), text_hash()).alias("key")


def materialize_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize the join keys and add a join hint based on their count.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the texts. Larger sets use a sort-merge join.
    """
    materialized_df, metrics = materialize_and_measure(keys_df, count=F.count("*"))
    return materialized_df.hint(
        "broadcast" if metrics["count"] <= MAX_BROADCAST_KEYS else "merge"
    )
