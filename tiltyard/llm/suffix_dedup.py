"""Exact substring deduplication using a distributed sparse suffix array.

1. Sampled splitters partition the suffixes into ranges, and each range into fixed-size buckets. Every anchored suffix
   is sent to its bucket along with the surrounding bytes (``suffix_buckets``).
2. Each bucket sorts its suffixes with multikey quicksort and compares adjacent ones (``suffix_sort``).
3. Windows that share a prefix with a splitter may have duplicates in other buckets. They are compared across buckets,
   using one representative per bucket.

Hashes only select which suffixes are sorted. String equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    releasing_memory,
    slice_batches,
)
from tiltyard.llm.corpus import (
    MAX_BROADCAST_KEYS,
    document_id,
    text_hash,
    text_or_empty,
)
from tiltyard.llm.suffix_buckets import partition_into_buckets, read_buckets
from tiltyard.llm.suffix_sort import PREFIX_BYTES, find_bucket_repeats
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import materialize, materialize_and_measure

MIN_REPEAT_BYTES = 200
BUCKET_BYTES = 2 << 20
_TEXT_KEY = ["doc_id", "text_hash"]
_MARKS_SCHEMA = "doc_id long, text_hash long, start long, end long, window binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents_df: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    num_ranges: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position in any document.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 offsets, end exclusive)
    and the remaining bytes as ``kept``. A span boundary may fall inside a character, so ``kept`` is binary. All
    occurrences are removed, including overlapping ones, and matches never cross document boundaries.

    Null, empty and short texts are left unchanged. Duplicate rows count as repeats of each other, null ids are treated
    like any other id, and extra columns are ignored. A bucket holds the suffixes of about ``bucket_bytes`` of text and
    needs roughly twenty times that in memory, regardless of corpus size or ``num_ranges``. By default, ``num_ranges``
    is derived from the corpus size.
    """
    if not PREFIX_BYTES <= min_bytes <= 10_000:
        raise ValueError(f"min_bytes must be between {PREFIX_BYTES} and 10,000")
    texts_df = documents_df.select(
        document_id().alias("given_id"),
        F.coalesce(document_id(), F.lit(0)).alias("doc_id"),
        text_hash(),
        text_or_empty().cast("binary").alias("text"),
    )
    payloads_df = partition_into_buckets(texts_df, min_bytes, bucket_bytes, num_ranges)
    candidates_df = materialize(
        payloads_df.mapInArrow(
            partial(_find_repeats_in_buckets, min_bytes), _MARKS_SCHEMA
        )
    )
    unresolved_df = candidates_df.filter("window IS NOT NULL")
    cross_bucket_df = join_skewed_lookup(
        unresolved_df,
        unresolved_df.groupBy("window").count().filter("count > 1"),
        "window",
        "semi",
    )
    matches_df = (
        candidates_df.filter("window IS NULL")
        .unionByName(cross_bucket_df)
        .drop("window")
        .distinct()
    )
    spans_df, metrics = materialize_and_measure(
        _merge_spans(matches_df), spans=F.sum(F.size("spans"))
    )
    can_broadcast = (metrics["spans"] or 0) <= MAX_BROADCAST_KEYS
    joined_df = texts_df.join(
        spans_df.hint("broadcast" if can_broadcast else "merge"), _TEXT_KEY, "left"
    )
    return joined_df.selectExpr(
        "given_id", "text", "coalesce(spans, array()) AS spans"
    ).mapInArrow(_remove_spans, _CLEANED_SCHEMA)


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into a sorted array of maximal ``spans``."""
    window_spec = Window.partitionBy(_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches_df.withColumn(
        "opening",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    filled_df = flagged_df.withColumn("start", F.max("opening").over(window_spec))
    merged_df = filled_df.groupBy(*_TEXT_KEY, "start").agg(F.max("end").alias("end"))
    return merged_df.groupBy(_TEXT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


@releasing_memory
def _find_repeats_in_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated byte ranges, plus candidates that need a cross-bucket check, which have ``window`` set."""
    for bucket in read_buckets(batches, window):
        locations = bucket.places
        result = find_bucket_repeats(
            to_binary_array(bucket.data, sizes_to_offsets(locations["size"])),
            locations,
            bucket.splitters,
            window,
        )
        span_index, offset, length = np.concatenate(
            [result.repeats, result.undecided]
        ).T
        yield pa.record_batch(
            {
                "doc_id": locations["doc_id"][span_index],
                "text_hash": locations["text_hash"][span_index],
                "start": locations["start"][span_index] + offset,
                "end": locations["start"][span_index] + offset + length,
                "window": pa.concat_arrays(
                    [pa.nulls(len(result.repeats), pa.binary()), result.undecided_bytes]
                ),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        cleaned_texts = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        columns = [
            batch["given_id"],
            pa.array(map(len, texts)),
            batch["spans"],
            pa.array(cleaned_texts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
