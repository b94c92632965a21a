"""Benchmark decontamination using a join on spaced seeds (see ``spaced_seeds``).

1. Split the benchmark into distinct *passages*, each representing all items that contain it, and index them by seed.
2. Scan the corpus once. A bounded-size Bloom filter rejects nearly all corpus seeds, and only the words around the
   remaining seeds are kept, as *excerpts*.
3. Join the distinct excerpts to the passages on seed, and verify each candidate alignment once.

Benchmark size affects neither the number of passes nor correctness. A benchmark that saturates the Bloom filter only
sends more seeds to the join. Frequent seeds are never dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import slice_batches
from tiltyard.llm.corpus import (
    materialize_join_keys,
    row_key,
    text_hash,
    valid_utf8_text,
    row_struct,
)
from tiltyard.llm.spaced_seeds import (
    FILTER_SHIFTS,
    PaddedWords,
    OverlapRule,
    verify_overlaps,
)
from tiltyard.llm.words import WordHasher
from tiltyard.operators.skew import repartition_for_explode, join_skewed_lookup
from tiltyard.sinks.scratch import materialize, materialize_and_measure

BLOOM_FILTER_BYTES = 32 << 20
HOT_SEED_THRESHOLD = 16
MIN_EVIDENCE_WORDS = 5
_FILTER_BYTES_PER_SEED = 64
_ITEM_SLICE_BYTES = 1 << 16
_EXCERPT_SCHEMA = "words binary, seeds array<struct<seed: long, place: long>>"


@dataclass(frozen=True)
class Overlaps:
    """The result of ``find_overlaps``. Word positions are zero-based.

    ``documents`` has one row per input row, with ``doc_id``, ``text_hash``, ``n_words``, the ``matched`` word positions
    and the lowest overlapping item id as ``first_item_id``. ``links`` maps each ``doc_id`` to every ``passage`` it
    overlaps, with the number of items sharing that passage as ``n_items``. ``members`` maps each ``passage`` to its
    ``item_id``s. Join ``links`` to ``members`` to get all overlapping document-item pairs.
    """

    documents: DataFrame
    links: DataFrame
    members: DataFrame


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_bytes: int = BLOOM_FILTER_BYTES,
    crowd: int = HOT_SEED_THRESHOLD,
) -> Overlaps:
    """Find all overlaps between the documents and the benchmark items (``item_id``, ``text``), of any item length.

    Null and empty texts never match, long texts are searched in full, and invalid UTF-8 bytes act as word separators.
    Duplicate items count once, while duplicate document rows and rows with null ids are preserved. Other columns are
    ignored, and empty input produces empty output.

    ``filter_bytes`` caps the Bloom filter size. A seed that occurs more than ``crowd`` times in the benchmark is a hot
    seed and is refined into more selective seeds. Both settings affect only performance.
    """
    item_passages_df, hot_seeds_df = _index_passages(benchmark, rule, crowd)
    members_df = item_passages_df.select("passage", "item_id").distinct()
    passages_df, passage_metrics = materialize_and_measure(
        item_passages_df.groupBy("passage", "words", "needed").agg(
            F.min("item_id").alias("first_item_id"),
            F.count_distinct(F.struct("item_id")).alias("n_items"),
        ),
        short_sizes=F.collect_set(
            F.when(F.col("needed") < rule.agreeing, F.col("needed"))
        ),
    )
    index_df, index_metrics = materialize_and_measure(
        item_passages_df.select("passage", F.inline("seeds")).distinct(),
        seeds=F.count("*"),
    )
    # Flag each hot seed by also adding its bitwise complement to the filter.
    filter_seeds_df = index_df.select("seed").union(
        hot_seeds_df.select(F.explode(F.array("seed", F.bitwise_not("seed"))))
    )
    seed_filter = _build_bloom_filter(
        filter_seeds_df,
        min(_FILTER_BYTES_PER_SEED * index_metrics["seeds"], filter_bytes),
    )

    scan_batches = partial(
        _scan, rule, seed_filter, list(passage_metrics["short_sizes"])
    )
    schema = f"key struct<doc_id: long, text_hash: long>, n_words long, start long, {_EXCERPT_SCHEMA}"
    scanned_df = documents.select(row_key(), valid_utf8_text()).mapInArrow(
        scan_batches, schema
    )
    scanned_df = materialize(
        scanned_df.withColumn("excerpt", F.xxhash64("words", "seeds"))
    )
    excerpts_df = scanned_df.filter("words IS NOT NULL")
    matches_df = _find_verified_matches(
        excerpts_df.select("excerpt", "words", "seeds").distinct(),
        index_df,
        passages_df,
        rule,
    )

    occurrences_df = excerpts_df.select("key", "start", "excerpt").distinct()
    links_df = (
        occurrences_df.join(matches_df, "excerpt")
        .select("key", "passage", "n_items")
        .distinct()
    )
    word_counts_df = scanned_df.filter("words IS NULL").select("key", "n_words")
    annotated_df = _with_matched_words(word_counts_df, occurrences_df, matches_df)
    return Overlaps(
        annotated_df, links_df.select("key.doc_id", "passage", "n_items"), members_df
    )


def is_contaminated(min_words: int = MIN_EVIDENCE_WORDS) -> Column:
    """Flag rows of ``Overlaps.documents`` that have at least ``min_words`` matched words or are fully matched.

    The threshold avoids false positives from short items such as "yes", which appear in many clean texts. Set it to 1
    to count those as well.
    """
    return (
        F.size("matched") >= F.greatest(F.least(F.lit(min_words), "n_words"), F.lit(1))
    ).alias("contaminated")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    min_words: int = MIN_EVIDENCE_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``is_contaminated``, preserving all columns. An empty benchmark drops nothing."""
    contaminated_df = find_overlaps(documents, benchmark, rule).documents.filter(
        is_contaminated(min_words)
    )
    keys_df = materialize_join_keys(
        contaminated_df.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    return (
        documents.select(row_struct(), row_key())
        .join(keys_df, "key", "anti")
        .select("row.*")
    )


def _index_passages(
    benchmark: DataFrame, rule: OverlapRule, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's passages, with their seeds and required match count (``needed``), and the hot seeds."""
    items_df = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_hash(), valid_utf8_text()
    )
    texts_df = repartition_for_explode(items_df.drop("item_id").distinct(), "text_hash")
    seeds_df = materialize(
        texts_df.mapInArrow(
            partial(_extract_item_seeds, rule), "text_hash long, seed long"
        )
    )
    hot_seeds_df = materialize(
        seeds_df.groupBy("seed").count().filter(F.col("count") > crowd)
    )
    hot_seeds_agg = F.collect_set(F.struct("seed", "count")).alias("crowds")
    hot_seeds_by_text_df = (
        seeds_df.join(hot_seeds_df, "seed").groupBy("text_hash").agg(hot_seeds_agg)
    )
    passages_df = repartition_for_explode(
        texts_df.join(hot_seeds_by_text_df, "text_hash", "left"), "text_hash"
    ).mapInArrow(
        partial(_extract_item_passages, rule),
        f"text_hash long, needed long, {_EXCERPT_SCHEMA}",
    )
    item_passages_df = passages_df.join(items_df.drop("text"), "text_hash").withColumn(
        "passage", F.xxhash64("words", "needed")
    )
    return materialize(item_passages_df.drop("text_hash")), hot_seeds_df


def _build_bloom_filter(seeds_df: DataFrame, max_bytes: int) -> Broadcast:
    """Build and broadcast the Bloom filter used by ``spaced_seeds.probe_bloom_filter``.

    The bits are aggregated in Spark, so only the filter's 64-bit blocks are collected to the driver.
    """
    index_bits = max(max_bytes // 8, 2).bit_length() - 1
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in FILTER_SHIFTS
    ]
    blocks_df = seeds_df.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(reduce(Column.bitwiseOR, bit_masks))
    )
    indices, values = blocks_df.toArrow().columns
    seed_filter = np.zeros(1 << index_bits, np.int64)
    seed_filter[indices.to_numpy()] = values.to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(seed_filter.view(np.uint64))


def _find_verified_matches(
    excerpts_df: DataFrame,
    index_df: DataFrame,
    passages_df: DataFrame,
    rule: OverlapRule,
) -> DataFrame:
    """Return the overlapping (``excerpt``, ``passage``) pairs, with the ``matched`` word positions in the excerpt."""
    alignments_df = (
        excerpts_df.selectExpr("excerpt", "inline(seeds) AS (seed, own_place)")
        .join(index_df, "seed")
        .selectExpr("excerpt", "passage", "own_place - place AS shift")
        .distinct()
        .join(passages_df, "passage")
        .join(excerpts_df.selectExpr("excerpt", "words AS own_words"), "excerpt")
    )
    schema = "excerpt long, passage long, first_item_id long, n_items long, matched array<long>"
    return materialize(
        alignments_df.mapInArrow(partial(_verify_candidates, rule.window), schema)
    )


def _with_matched_words(
    word_counts_df: DataFrame, occurrences_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    def aggregate_matches(df: DataFrame, group_col: str) -> DataFrame:
        grouped = df.withColumn("word", F.explode("matched")).groupBy(group_col)
        return grouped.agg(
            F.collect_set("word").alias("matched"),
            F.min("first_item_id").alias("first_item_id"),
        )

    joined_df = join_skewed_lookup(
        occurrences_df, aggregate_matches(matches_df, "excerpt"), "excerpt"
    )
    doc_matches_df = aggregate_matches(
        joined_df.withColumn(
            "matched", F.expr("transform(matched, place -> start + place)")
        ),
        "key",
    )
    return join_skewed_lookup(word_counts_df, doc_matches_df, "key", "left").selectExpr(
        "key.*",
        "n_words",
        "coalesce(sort_array(matched), array()) AS matched",
        "first_item_id",
    )


def _iter_layouts(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, PaddedWords]]:
    hash_words = WordHasher()
    return ((batch, PaddedWords(hash_words(batch["text"]), rule)) for batch in batches)


def _extract_item_seeds(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of items with at least ``rule.agreeing`` words.

    Shorter items are skipped because each has a single seed that no other passage shares.
    """
    for batch, layout in _iter_layouts(rule, slice_batches(batches, _ITEM_SLICE_BYTES)):
        hits = layout.item_seeds()
        text_indices = layout.texts(hits.positions)
        seeds = pa.record_batch(
            {
                "text_hash": batch["text_hash"].take(text_indices),
                "seed": hits.seeds.view(np.int64),
            }
        )
        yield seeds.filter(layout.sizes[text_indices] >= rule.agreeing)


def _extract_item_passages(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, layout in _iter_layouts(rule, slice_batches(batches, _ITEM_SLICE_BYTES)):
        hits, (hot_seeds, hot_counts) = (
            layout.item_seeds(),
            batch["crowds"].flatten().flatten(),
        )
        counts = (
            hot_counts.take(pc.index_in(hits.seeds.view(np.int64), hot_seeds))
            .fill_null(0)
            .to_numpy()
        )
        refined_windows = layout.narrowed_windows(
            hits.take(counts > 0), counts[counts > 0]
        )
        for text_indices, passages in (
            layout.excerpts(hits.take(counts == 0)),
            *refined_windows,
        ):
            required_matches = layout.sizes[text_indices].clip(max=rule.agreeing)
            item_columns = {
                "text_hash": batch["text_hash"].take(text_indices),
                "needed": required_matches,
            }
            yield pa.record_batch(
                item_columns | {"words": passages["words"], "seeds": passages["seeds"]}
            )


def _scan(
    rule: OverlapRule,
    seed_filter: Broadcast,
    short_sizes: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per excerpt, plus one row per document with null excerpt columns."""
    for batch, layout in _iter_layouts(rule, slice_batches(batches)):
        text_indices, excerpt_columns = layout.excerpts(
            layout.probes(seed_filter.value, short_sizes)
        )
        excerpts = pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "n_words": layout.sizes[text_indices],
                **excerpt_columns,
            }
        )
        yield excerpts
        null_columns = {
            name: pa.nulls(len(batch), excerpts[name].type) for name in excerpt_columns
        }
        yield pa.record_batch(
            {"key": batch["key"], "n_words": layout.sizes, **null_columns}
        )


def _verify_candidates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="words"):
        shifts = batch["shift"].to_numpy()
        required_matches = batch["needed"].to_numpy()
        matched_positions = verify_overlaps(
            batch["own_words"], batch["words"], shifts, required_matches, window
        )
        matches = batch.select(
            ["excerpt", "passage", "first_item_id", "n_items"]
        ).append_column("matched", matched_positions)
        yield matches.filter(pc.greater(matched_positions.value_lengths(), 0))
