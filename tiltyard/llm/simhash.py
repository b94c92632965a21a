"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks, so distinct
fingerprints are bucketed by block and candidate pairs are then verified. Oversized buckets are neither truncated nor
compared exhaustively: the same argument applies to their remaining bits, so they are split recursively until every
bucket is small. Each bucket emits only enough edges to connect its near-duplicates.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiltyard.llm.arrays import split_by_size, slice_batches, expand_counts
from tiltyard.llm.corpus import (
    document_id,
    materialize_join_keys,
    row_key,
    text_hash,
    row_struct,
    text_or_empty,
)
from tiltyard.models.components import connected_components, union_components
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024
_SEED = 42
_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "block"]
_MEMBERS_PER_STEP = 1 << 14


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed fingerprint of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words returns zero.
    """
    if not (words := text.lower().split()):
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for every row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``. Its
    ``component_id`` is its smallest ``doc_id``, which is null only if all its ids are null. Null, empty and blank texts
    have fingerprint zero and are grouped like any other text. Duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    texts = documents.select(
        document_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    hashed_df = texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )
    rows = materialize(hashed_df)
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct_df = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    representatives = (
        components.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    lookup_df = distinct_df.join(
        join_skewed_lookup(components, representatives, "component"),
        "fingerprint",
        "left",
    )
    return join_skewed_lookup(
        rows,
        lookup_df.selectExpr("fingerprint", "coalesce(leader, first) AS leader"),
        "fingerprint",
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest ``doc_id``, nulls last.

    Ties are broken by the smallest text hash, then by the row's JSON representation. The keys to drop are materialized
    and counted first, so the text is shuffled only when there are many of them.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), "is_first"
    ).count()
    duplicate_keys, metrics = materialize_and_measure(
        key_counts.filter("NOT is_first OR count > 1"), tied=F.count_if("is_first")
    )
    rows = documents.select(row_key(), row_struct())
    deduplicated_df = rows.join(
        materialize_join_keys(duplicate_keys.select("key")), "key", "anti"
    )
    if metrics["tied"]:
        tied_df = rows.join(
            materialize_join_keys(duplicate_keys.filter("is_first").select("key")),
            "key",
            "semi",
        )
        deduplicated_df = deduplicated_df.union(
            tied_df.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated_df.select("row.*")


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance`` bits.
    """
    # A bucket above this size has more than max_distance varying bits, so it can always be split.
    bucket_size = max(bucket_size, 2**max_distance)
    pending_df = distinct_df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    small_bucket_dfs = []
    while masks:
        blocks = _split_buckets(pending_df, masks, max_distance + 1)
        # Deduplicate after the first round, since different split orders can produce the same mask.
        blocks = materialize(blocks.distinct()) if small_bucket_dfs else blocks
        sizes = blocks.groupBy(_BUCKET_KEY).count()
        oversized_df, metrics = materialize_and_measure(
            sizes.filter(F.col("count") > bucket_size), masks=F.collect_set("mask")
        )
        pending_df = blocks.join(oversized_df, _BUCKET_KEY, "semi")
        masks = metrics["masks"]
        small_bucket_dfs.append(
            blocks.join(oversized_df, _BUCKET_KEY, "anti") if masks else blocks
        )
    buckets = (
        reduce(DataFrame.unionByName, small_bucket_dfs)
        .groupBy(_BUCKET_KEY)
        .agg(F.collect_set("fingerprint").alias("all"))
    )
    return (
        buckets.filter(F.size("all") > 1)
        .select("all")
        .mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")
    )


def _split_buckets(df: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per refined ``mask``, with the masked bits in ``block``."""
    lookup_json = json.dumps({mask: _refine_mask(mask, num_blocks) for mask in masks})
    refined_masks = F.from_json(F.lit(lookup_json), "map<string, array<long>>")[
        F.col("mask").cast("string")
    ]
    return df.select("fingerprint", F.explode(refined_masks).alias("mask")).withColumn(
        "block", F.expr("fingerprint & mask")
    )


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the mask's unset bits into disjoint blocks and return the mask ORed with each, as signed integers."""
    unset_bits = [
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(_FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = [
            simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns(["text"]).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["all"].value_lengths().to_numpy()
        for chunk in split_by_size(sizes, _MEMBERS_PER_STEP):
            members = batch["all"][chunk].flatten().to_numpy()
            fingerprints, nodes = np.unique(members, return_inverse=True)
            bucket_idx, position = expand_counts(sizes[chunk])
            num_following = sizes[chunk][bucket_idx] - position - 1
            roots = np.arange(len(fingerprints))
            active = np.arange(len(members))
            for offset in range(1, sizes[chunk].max()):
                active = active[num_following[active] >= offset]
                matches = active[
                    np.bitwise_count(
                        (members[active] ^ members[active + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                roots = union_components(roots, nodes[matches], nodes[matches + offset])
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )
