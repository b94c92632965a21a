"""Queries that apply each operator to a full input table, replacing large outputs with digests."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.llm.alignment import align_tokens, with_link_support
from tiltyard.llm.centroids import cluster_vectors
from tiltyard.llm.corpus import prefer_small_batches, read_input
from tiltyard.llm.decontamination import find_overlaps, is_contaminated
from tiltyard.llm.packing import assemble_sequences, pack_documents
from tiltyard.llm.quality import OutlierFences, evaluate_quality
from tiltyard.llm.secret_scan import find_secrets
from tiltyard.llm.simhash import find_near_duplicate_groups
from tiltyard.llm.suffix_dedup import remove_repeats
from tiltyard.llm.token_counts import count_tokens
from tiltyard.llm.token_store import read_tokens, write_tokens
from tiltyard.llm.tokenizer import tokenizer_path
from tiltyard.llm.toxicity import judge_toxicity
from tiltyard.operators.skew import repartition_small_scan
from tiltyard.sinks.scratch import make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
PACKED_END_ID = 2
STORED_END_ID = 1
FOLDS = 5


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts_df = count_tokens(
        _documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    documents = read_input(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKED_END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the padded 4,096-token training sequences with their document boundaries."""
    documents = read_input(spark, data_dir, "documents")
    return assemble_sequences(
        pack_documents(
            documents, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKED_END_ID
        )
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    prefer_small_batches(spark)
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, its matched word count and the first matching item."""
    return find_overlaps(
        _documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    ).documents.select(
        "doc_id",
        is_contaminated(),
        "n_words",
        F.size("matched").cast("long").alias("matched_words"),
        "first_item_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and per-language rejection flag. Training excludes the 20% holdout set."""
    return judge_toxicity(
        _documents(spark, data_dir), training_labels(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out for evaluation based on a checksum of the id."""
    return read_input(spark, data_dir, "labels").filter(~_is_held_out())


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-format secrets, plus all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as seekable compressed shards, then read back each document's position and checksum."""
    prefer_small_batches(spark)
    path = output_dir or make_scratch_path(spark, "tokens")
    documents = read_input(spark, data_dir, "documents")
    write_tokens(
        documents, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), STORED_END_ID
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and report how frequent those links are."""
    tokenizer_files = [
        tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    ]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned_df = (
        align_tokens(_documents(spark, data_dir), *tokenizer_files)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    return with_link_support(aligned_df).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it compresses typically for its language and length."""
    documents = _documents(spark, data_dir)
    return evaluate_quality(
        documents,
        fences=OutlierFences(),
        kind="lang" if "lang" in documents.columns else None,
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8) and squared distance, with the inertia and a digest of the centroid.

    Distances and inertias that overflow 64 bits are null.
    """
    clustering = cluster_vectors(
        read_input(spark, data_dir, "embeddings"), dimensions=64, k=8, rounds=10, seed=3
    )

    def lookup_by_cluster(values: Iterable[str]) -> Column:
        return F.lit(list(values)).cast("array<string>")[F.col("cluster")]

    return clustering.assignments.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(
                map(str, clustering.inertias)
            ).try_cast("long"),
            "inertia": F.lit(str(sum(clustering.inertias))).try_cast("long"),
            "centroid_sha256": F.sha2(
                lookup_by_cluster(
                    ",".join(map(str, centroid)) for centroid in clustering.centroids
                ),
                256,
            ),
        }
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
