"""Find duplicate and near-duplicate decks. Each input row is a ``decklist_url`` with sorted distinct ``cards``."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.cards import deck_fingerprint
from tiltyard.operators.skew import (
    HotKeys,
    get_parallelism,
    join_large_payload,
    join_skewed_lookup,
    repartition_small_scan,
)
from tiltyard.sinks.scratch import materialize, materialize_and_measure

# The probability that a pair exactly at the threshold collides in a given MinHash band, and that it collides in none.
BAND_AGREEMENT = 0.1
MISS_RATE = 0.005
# Hot key threshold for joins: a build with more copies, or a bucket with more builds, is split across tasks.
CROWDED = 300
# Buckets with up to this many builds need no join: their sketches are compared as arrays, at a few nanoseconds a pair.
COMPARED_IN_PLACE = 20_000
# Buckets are packed into bins of about this many entries for the shuffle.
BIN_ENTRIES = 1_000_000

_ENTRIES = {"bucket": "long", "number": "long", "size": "int", "sketch": "long"}


def similar_pairs(
    decks: DataFrame, threshold: float, crowded: int | None = None
) -> DataFrame:
    """Return the deck pairs whose Jaccard ``similarity`` is at least the threshold, with their ``shared_cards``.

    Identical decks are deduplicated into one build before the search and are always found. MinHash LSH generates
    candidate pairs of builds, which are then verified exactly; a pair exactly at the threshold is missed with
    probability ``MISS_RATE``, and a more similar one far less often. ``crowded`` overrides the skew thresholds above
    which buckets and copies are split across tasks; it does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            f"threshold must lie strictly between 0 and 1, not {threshold}"
        )
    deck_builds = materialize(
        decks.withColumn("build", deck_fingerprint(F.col("cards")))
    )
    builds = deck_builds.groupBy("build", "cards").agg(F.count("*").alias("copies"))
    summary_cols = {
        "number": F.monotonically_increasing_id(),
        "size": F.size("cards"),
        "sketch": _parity_sketch(),
    }
    builds, metrics = materialize_and_measure(
        builds.withColumns(summary_cols), count=F.count("*")
    )

    candidates = _find_candidate_pairs(builds, metrics["count"], threshold, crowded)
    verified = _with_similarity(candidates, builds).filter(
        F.col("similarity") >= threshold
    )
    duplicates = builds.filter("copies > 1").selectExpr(
        "build", "build AS other", "size AS shared_cards", "1D AS similarity"
    )
    return _expand_to_deck_pairs(
        verified.unionByName(duplicates),
        deck_builds.select("build", "decklist_url"),
        crowded or CROWDED,
    )


def _build_lsh_entries(builds: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return an entry per build and MinHash band, packed into arrays by ``bin``, with enough bands for ``MISS_RATE``."""
    hashes_per_band = max(1, round(math.log(BAND_AGREEMENT) / math.log(threshold)))
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(1 - threshold**hashes_per_band)
    )
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, hashes_per_band), np.uint64
    ) | np.uint64(1)
    bins_per_band = max(
        math.ceil(count / BIN_ENTRIES),
        math.ceil(4 * get_parallelism(builds) / num_bands),
    )
    hashes = F.transform("cards", lambda card: F.xxhash64(card)).alias("hashes")
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _ENTRIES.items()
    )
    hashed = repartition_small_scan(builds, "number").select(
        "number", "size", "sketch", hashes
    )
    return hashed.mapInArrow(
        partial(_assign_bins, multipliers, bins_per_band), f"bin long, {array_fields}"
    )


def _assign_bins(
    multipliers: np.ndarray, per_band: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashes = batch["hashes"]
        entries = batch.drop_columns(["hashes"])
        values = hashes.flatten().to_numpy().view(np.uint64)
        starts = hashes.offsets.to_numpy()[:-1] - hashes.offsets[0].as_py()
        for band, band_multipliers in enumerate(multipliers):
            buckets = sum(
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in band_multipliers
            ).view(np.int64)
            order = np.argsort(
                bins := band * per_band + buckets % per_band, kind="stable"
            )
            bin_ids, bin_offsets = np.unique(bins[order], return_index=True)
            columns = entries.append_column("bucket", pa.array(buckets)).take(order)
            arrays = {
                name: pa.ListArray.from_arrays(
                    [*bin_offsets, len(batch)], columns[name]
                )
                for name in _ENTRIES
            }
            yield pa.record_batch({"bin": bin_ids, **arrays})


def _parity_sketch() -> Column:
    """Return a 64-bit sketch where each card flips one bit, so Hamming distance lower-bounds the differing cards."""
    return F.expr(
        "aggregate(cards, 0L, (bits, card) -> bits ^ shiftleft(1L, pmod(hash(card), 64)))"
    )


def _find_candidate_pairs(
    builds: DataFrame, count: int, threshold: float, crowded: int | None
) -> DataFrame:
    """Return the id pairs (``number``, ``other``) of builds that share a bucket and pass the sketch filter."""
    # Maximum number of differing cards as a fraction of the two decks' combined size, plus a rounding tolerance.
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9

    def compare_bin(bin_table: pa.Table) -> pa.Table:
        return _compare_in_buckets(
            bin_table, max_diff_ratio, crowded or COMPARED_IN_PLACE
        )

    bins = _build_lsh_entries(builds, count, threshold).groupBy("bin")
    bin_results, metrics = materialize_and_measure(
        bins.applyInArrow(
            compare_bin, "number long, other long, is_crowd boolean"
        ).distinct(),
        crowds=F.count_if("is_crowd"),
    )
    pairs = bin_results.filter("NOT is_crowd").select("number", "other")
    if not metrics["crowds"]:
        return pairs
    skewed_entries = bin_results.filter("is_crowd").selectExpr(
        "number", "other AS bucket"
    )
    split_entries = materialize(
        _split_skewed_buckets(skewed_entries, builds, threshold)
    )
    other_entries = split_entries.selectExpr(
        "bucket", "number AS other", "size AS other_size", "sketch AS other_sketch"
    )
    max_distance = max_diff_ratio * (F.col("size") + F.col("other_size"))
    is_candidate = (F.col("number") < F.col("other")) & (
        F.expr("bit_count(sketch ^ other_sketch)") <= max_distance
    )
    joined = HotKeys.of(split_entries, ["bucket"], crowded or CROWDED).join(
        split_entries, other_entries
    )
    return pairs.union(joined.filter(is_candidate).select("number", "other")).distinct()


def _compare_in_buckets(
    bin_table: pa.Table, max_diff_ratio: float, crowded: int
) -> pa.Table:
    """Return the candidate pairs in a bin's buckets. A build in a skewed bucket is returned with its bucket instead.

    Once the number of pairs exceeds ``BIN_ENTRIES``, any unfinished buckets are treated as skewed too.
    """
    entries = {
        name: bin_table[name].combine_chunks().flatten().to_numpy() for name in _ENTRIES
    }
    _, bucket_idx, bucket_sizes = np.unique(
        entries["bucket"], return_inverse=True, return_counts=True
    )
    # Sort the largest buckets last, so those that still have pairs at a given offset form a contiguous slice.
    colliding = np.flatnonzero(bucket_sizes[bucket_idx] > 1)
    order = colliding[
        np.argsort(
            bucket_sizes[bucket_idx[colliding]] * len(bucket_sizes)
            + bucket_idx[colliding]
        )
    ]
    (buckets, build_ids, sizes, sketches), bucket_sizes = (
        column[order] for column in entries.values()
    ), bucket_sizes[bucket_idx[order]]
    end = np.searchsorted(bucket_sizes, crowded, "right")
    bits = sketches.view(np.uint64)
    max_distance = min(int(2 * max_diff_ratio * sizes.max(initial=0)), 64)

    pairs, num_pairs, offset = [], 0, 1
    while (start := np.searchsorted(bucket_sizes, offset, "right")) < end:
        if num_pairs > BIN_ENTRIES:
            end = start
            break
        distances = np.bitwise_count(
            bits[start : end - offset] ^ bits[start + offset : end]
        )
        near_idx = np.flatnonzero(distances <= max_distance)
        pair_idx = start + near_idx + np.array([[0], [offset]])
        is_candidate = (buckets[pair_idx[0]] == buckets[pair_idx[1]]) & (
            distances[near_idx] <= max_diff_ratio * sizes[pair_idx].sum(axis=0)
        )
        pairs.append(np.sort(build_ids[pair_idx[:, is_candidate]], axis=0))
        num_pairs = num_pairs + pairs[-1].shape[1]
        offset = offset + 1
    number, other = np.hstack([*pairs, [build_ids[end:], buckets[end:]]])
    return pa.table(
        {
            "number": number,
            "other": other,
            "is_crowd": np.arange(len(number)) >= num_pairs,
        }
    )


def _split_skewed_buckets(
    crowds: DataFrame, builds: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets skewed by popular cards using prefix filtering. Similar decks always share one of their rarest cards."""
    build_cols = ["number", "size", "sketch"]
    cards = builds.join(crowds, "number", "left_semi").select(
        *build_cols, F.explode("cards").alias("card")
    )
    by_rarity = (
        join_skewed_lookup(cards, cards.groupBy("card").count(), "card")
        .groupBy(build_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "card")))["card"].alias(
                "cards"
            )
        )
    )
    prefix_length = (F.size("cards") - F.floor(threshold * F.size("cards")) + 1).cast(
        "int"
    )
    prefix_cards = by_rarity.select(
        *build_cols, F.explode(F.slice("cards", 1, prefix_length)).alias("card")
    )
    return (
        crowds.join(prefix_cards, "number")
        .withColumn("bucket", F.xxhash64("bucket", "card"))
        .drop("card")
    )


def _with_similarity(pairs: DataFrame, builds: DataFrame) -> DataFrame:
    """Resolve id pairs to ``build`` and ``other``, and compute their exact ``shared_cards`` and ``similarity``."""
    cards = builds.select("number", "build", "cards")
    return (
        join_large_payload(
            pairs.withColumnRenamed("other", "other_number"), cards, "number"
        )
        .join(
            cards.toDF("other_number", "other", "other_cards").hint("merge"),
            "other_number",
        )
        .withColumn("shared_cards", F.size(F.array_intersect("cards", "other_cards")))
        .withColumn(
            "similarity",
            F.expr("shared_cards / (size(cards) + size(other_cards) - shared_cards)"),
        )
        .select("build", "other", "shared_cards", "similarity")
    )


def _expand_to_deck_pairs(
    pairs: DataFrame, deck_builds: DataFrame, crowded: int
) -> DataFrame:
    """Expand build pairs into deck pairs, splitting builds with many copies across tasks to avoid skew."""
    hot_builds = HotKeys.of(deck_builds, ["build"], crowded)
    left_expanded = hot_builds.join(deck_builds, pairs).selectExpr(
        "other AS build", "decklist_url AS first_url", "shared_cards", "similarity"
    )
    return (
        hot_builds.join(left_expanded, deck_builds)
        .filter("similarity < 1 OR first_url < decklist_url")
        .selectExpr(
            "least(first_url, decklist_url) AS deck_a",
            "greatest(first_url, decklist_url) AS deck_b",
            "shared_cards",
            "similarity",
        )
    )
