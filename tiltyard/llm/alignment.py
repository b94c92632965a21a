"""Token alignment between two tokenizers, per document and aggregated over the corpus.

Token boundaries shared by both tokenizers split a text into *groups*. Within a group, each token from one tokenizer is
*linked* to each token from the other. Link counts can be used to transfer embeddings or predictions across vocabularies.

Texts are aligned map-side (``token_windows``). Only id pair counts are shuffled, pre-aggregated within each task.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import apply_in_slices, slice_batches, segment_sums
from tiltyard.llm.corpus import document_id, text_or_empty
from tiltyard.llm.spelling import SpellingTokenizer
from tiltyard.llm.token_windows import ID_BITS, TokenAligner, unpack_links
from tiltyard.sinks.scratch import materialize, materialize_and_measure

MAX_BROADCAST_PAIRS = 2_000_000
_SLICE_BYTES = 2 << 20
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_SUPPORT_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
)


def align_tokens(
    documents: DataFrame, tokenizer_a_path: str, tokenizer_b_path: str
) -> DataFrame:
    """Align each document, returning ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    Each path points to a byte-level ``tokenizers`` ``.json`` file or a SentencePiece model. Text is encoded with a
    leading space, and special tokens are treated as plain text. ``groups`` lists the token ids in order, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the linked pairs in packed form, for ``count_links`` and ``with_link_support``.

    A text yields no tokens (zero counts and empty ``groups``) if it is null, empty or invalid UTF-8, or if it does not
    round-trip through both tokenizers. Long texts are not truncated. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    tokenizer_files = [
        (path, Path(path).read_bytes()) for path in (tokenizer_a_path, tokenizer_b_path)
    ]
    # Workers reuse their copy of a broadcast across tasks, so the cache of aligned windows persists with it.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"files": tokenizer_files}
    )
    text = (
        F.coalesce(F.try_validate_utf8(text_or_empty()), F.lit(""))
        .cast("binary")
        .alias("text")
    )
    return documents.select(document_id(), text).mapInArrow(
        partial(_align_batches, worker_state), _ALIGNMENT_SCHEMA
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the documents (``n_documents``) that link each ``a_id`` and ``b_id``, treating each row as a document.

    ``is_best`` flags the pair with the highest count per ``a_id``, including ties. One count per ``a_id`` is broadcast.
    """
    partial_counts = aligned.select("links").mapInArrow(
        _count_documents_per_pair, "pair long, n_documents long"
    )
    counts = materialize(
        partial_counts.groupBy("pair").agg(F.sum("n_documents").alias("n_documents"))
    ).select(
        F.shiftright("pair", ID_BITS).alias("a_id"),
        (F.col("pair") % (1 << ID_BITS)).alias("b_id"),
        "n_documents",
    )
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    return counts.join(max_counts, "a_id").select(
        *counts.columns, F.expr("n_documents = highest").alias("is_best")
    )


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (number of best-pair links) and ``count_sum`` (sum of their pairs' counts).

    ``count_sum`` adds up ``n_documents`` over all links in the row. All other columns are materialized, so drop
    ``groups`` first if it is not needed. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast, which
    resolves hot keys map-side and avoids skew. The remaining pairs are resolved with a join.
    """
    # Row ids distinguish duplicate rows, and are stable once materialized.
    passthrough = F.struct(
        *(aligned[name] for name in aligned.columns if name != "links")
    ).alias("row")
    indexed = materialize(
        aligned.select(
            F.monotonically_increasing_id().alias("number"), passthrough, "links"
        )
    )
    pair = (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair")
    counts, metrics = materialize_and_measure(
        count_links(indexed).select(pair, "n_documents", "is_best"), pairs=F.count("*")
    )
    if metrics["pairs"] <= max_broadcast_pairs:
        return indexed.select("row", _compute_link_support(counts)).select(
            "row.*", "support.n_best", "support.count_sum"
        )

    [threshold] = counts.approxQuantile(
        "n_documents", [1 - max_broadcast_pairs / metrics["pairs"]], 1e-4
    )
    hot_pairs = (
        counts.filter(F.col("n_documents") > threshold)
        .orderBy(F.desc("n_documents"))
        .limit(max_broadcast_pairs)
    )
    partial_support = materialize(
        indexed.select("number", "row", _compute_link_support(hot_pairs))
    )
    sum_exprs = {"n_best": "IF(is_best, times, 0)", "count_sum": "times * n_documents"}
    rare_support = (
        partial_support.select("number", F.inline("support.rare"))
        .join(counts, "pair")
        .groupBy("number")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
    )
    total_exprs = [
        f"support.{name} + coalesce({name}, 0) AS {name}" for name in sum_exprs
    ]
    return partial_support.join(rare_support, "number", "left").selectExpr(
        "row.*", *total_exprs
    )


def _align_batches(
    worker_state: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = worker_state.value
    for batch in slice_batches(batches, _SLICE_BYTES):
        if "aligner" not in state:
            state["aligner"] = TokenAligner(
                *(SpellingTokenizer.load(*file) for file in state["files"])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **state["aligner"](batch["text"].cast(pa.binary())),
            }
        )


def _count_documents_per_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "links"):
        pairs, _, _ = unpack_links(batch["links"])
        yield pa.record_batch(pc.value_counts(pairs).flatten(), ["pair", "n_documents"])


def _compute_link_support(bounded_counts: DataFrame) -> Column:
    """Compute each row's ``support`` by broadcast lookup of its ``links``, listing unmatched pairs in ``rare``."""
    table = bounded_counts.toArrow().sort_by("pair")
    # Append a sentinel that sorts after all real pairs and supplies the defaults for lookup misses.
    sentinel = {"pair": np.iinfo(np.int64).max, "n_documents": 0, "is_best": False}
    lookup = bounded_counts.sparkSession.sparkContext.broadcast(
        [np.append(table[name], sentinel[name]) for name in sentinel]
    )

    def compute_support(links: pa.Array) -> pa.StructArray:
        known_pairs, n_documents, is_best = lookup.value
        pairs, occurrences, offsets = unpack_links(links)
        encoded = pc.dictionary_encode(pairs)
        indices = np.searchsorted(known_pairs, encoded.dictionary.to_numpy())
        indices = np.where(
            known_pairs[indices] == encoded.dictionary.to_numpy(), indices, -1
        )[encoded.indices]
        rare_indices = np.flatnonzero(indices < 0)
        rare_links = pa.StructArray.from_arrays(
            [pairs[rare_indices], occurrences[rare_indices]], ["pair", "times"]
        )
        sums = [
            segment_sums(occurrences * values[indices], offsets)
            for values in (is_best, n_documents)
        ]
        columns = [
            *sums,
            pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), rare_links
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])

    @F.arrow_udf(_SUPPORT_SCHEMA)
    def support(links: pa.Array) -> pa.Array:
        return apply_in_slices(compute_support, links)

    return support("links").alias("support")
