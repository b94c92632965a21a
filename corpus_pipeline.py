"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Its result is written as Parquet to the shared directory
and read back, so losing an executor never recomputes an earlier stage. All stages except the last preserve their input
columns, regardless of column names. In every stage, null text is treated as empty, a null id or language is a regular
value, text is never truncated, and empty input produces empty output. If the session has no Arrow batch size
configured, a small one is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.llm.corpus import prefer_small_batches, read_input
from tiltyard.llm.decontamination import drop_contaminated
from tiltyard.llm.packing import pack_documents
from tiltyard.llm.queries import PACKED_END_ID, WORD_TOKENIZER, training_labels
from tiltyard.llm.secret_scan import redact_secrets
from tiltyard.llm.simhash import drop_near_duplicates
from tiltyard.llm.tokenizer import tokenizer_path
from tiltyard.llm.toxicity import drop_toxic
from tiltyard.operators.skew import repartition_small_scan
from tiltyard.sinks.scratch import release_materialized, materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold. Duplicate clean rows are kept."""
    prefer_small_batches(spark)
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates. Texts without words form a single group."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate clean rows are kept."""
    prefer_small_batches(spark)
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where redaction changes the text length. No rows are dropped."""
    prefer_small_batches(spark)
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences. Return segments with ids and a checksum."""
    prefer_small_batches(spark)
    return pack_documents(
        docs, tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    docs = repartition_small_scan(read_input(spark, sf_dir, "documents"), "doc_id")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_result(spark, stage, spark, docs, sf_dir)
        if stage_index:
            release_materialized(previous_docs)
    return docs
