"""Partition the suffixes of a corpus into fixed-size buckets using two levels of sampled splitters.

The first level range-partitions the suffixes, one range per task, and is the only shuffle. Each task receives its
range's sample keys ahead of its suffixes, selects local splitters from them, and assigns the suffixes to buckets in a
streaming pass. Spark's sort, which can spill to disk, then makes each bucket contiguous.

Splitters are salted, so the suffixes of a passage shared by a third of the corpus are spread over as many ranges and
buckets as needed. Anchored spans (see ``suffix_sort``) overlap, so they are shuffled as compressed payloads.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import (
    SLICE_BYTES,
    flat_bytes,
    sizes_to_offsets,
    releasing_memory,
    slice_batches,
)
from tiltyard.llm.ordering import with_position
from tiltyard.llm.suffix_sort import (
    LOCATION_DTYPE,
    find_anchored_spans,
    sort_key_dtype,
    build_sort_keys,
)
from tiltyard.operators.skew import get_parallelism
from tiltyard.sinks.scratch import materialize_and_measure

MIN_BUCKETS_PER_RANGE = 3
MOST_BUCKETS_PER_RANGE = 2048
USUAL_RANGES = 4096
_SAMPLES_PER_BUCKET = 64
_SEGMENT_WINDOWS = 1 << 16
_SCAN_BYTES = 1 << 16
_TEXT_BLOCK_BYTES = 24 << 20
_SPAN_BLOCK_BYTES = 6 << 20
_KEYS_PER_STEP = 1 << 12
_SHUFFLE_LEVEL, _LOCAL_LEVEL = 3, -5
# ``keys`` holds sample keys in rows without spans, and the bucket's splitters once a payload is assigned to a bucket.
_PAYLOAD_SCHEMA = "target int, keys binary, places binary, texts binary"


@dataclass(frozen=True)
class Bucket:
    """The spans between two adjacent ``splitters``: their locations (``places``) and concatenated bytes (``data``)."""

    splitters: np.ndarray
    places: np.ndarray
    data: np.ndarray


def partition_into_buckets(
    texts_df: DataFrame, window: int, bucket_bytes: int, num_ranges: int | None = None
) -> DataFrame:
    """Pack all anchored spans into payloads grouped by bucket. Use ``read_buckets`` to decode a partition.

    The input needs ``doc_id``, ``text_hash`` and ``text`` columns. Each bucket covers about ``bucket_bytes`` of text,
    regardless of ``num_ranges``. As in Spark's own sort, one splitter per range is broadcast.
    """
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = total_bytes // bucket_bytes + 1
    num_ranges = num_ranges or max(
        choose_range_count(num_buckets), get_parallelism(texts_df)
    )
    step = max(
        total_bytes // (max(num_buckets, 2 * num_ranges) * _SAMPLES_PER_BUCKET), window
    )
    full_texts_df = texts_df.withColumn("start", F.lit(0))
    segments_df = _extract_excerpts(
        full_texts_df, window, F.lit(0), _SEGMENT_WINDOWS, _SEGMENT_WINDOWS + window - 1
    )
    # Allow negative offsets. Otherwise a segment's first spans would never be sampled, however often they occur.
    sample_offset = (
        F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(step)) - window // 2
    )
    excerpts_df = _extract_excerpts(
        segments_df, window, sample_offset, step, 3 * window
    )
    keys_df = excerpts_df.mapInArrow(partial(_sample_keys, window), "key binary")
    sample_df, metrics = materialize_and_measure(keys_df, keys=F.count("*"))
    splitters = texts_df.sparkSession.sparkContext.broadcast(
        _select_splitters(metrics["keys"] // num_ranges + 1, sample_df, window)
    )
    return (
        segments_df.mapInArrow(
            partial(_partition_into_ranges, splitters, window), _PAYLOAD_SCHEMA
        )
        .union(
            sample_df.mapInArrow(partial(_partition_sample, splitters), _PAYLOAD_SCHEMA)
        )
        .repartitionById(num_ranges, "target")
        .sortWithinPartitions(F.isnull("keys"))
        .mapInArrow(
            partial(
                _split_range, splitters, metrics["keys"] // num_buckets + 1, window
            ),
            _PAYLOAD_SCHEMA,
        )
        .sortWithinPartitions("target")
    )


def choose_range_count(num_buckets: int) -> int:
    """Choose the number of ranges: small ones to avoid spills, growing once there are many so payloads don't shrink."""
    return max(
        min(num_buckets // MIN_BUCKETS_PER_RANGE, USUAL_RANGES),
        num_buckets // MOST_BUCKETS_PER_RANGE + 1,
    )


def read_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Bucket]:
    """Yield the buckets of one partition, holding only one in memory at a time."""
    for (_, splitters), payloads in groupby(
        _iter_rows(batches), itemgetter("target", "keys")
    ):
        yield Bucket(
            np.frombuffer(splitters, sort_key_dtype(window)),
            *_unpack_payloads(list(payloads)),
        )


def _extract_excerpts(
    texts_df: DataFrame, window: int, first_offset: Column, step: int, size: int
) -> DataFrame:
    """Extract ``size`` bytes every ``step`` bytes, starting at ``first_offset``, while a full window remains.

    A negative offset is clamped to the start of the text, and the ``early`` column records the shift.
    """

    def build_excerpt(offset: Column) -> Column:
        clamped_offset = F.greatest(offset, F.lit(0))
        text = F.substring("text", clamped_offset + 1, size).alias("text")
        return F.struct(
            (F.col("start") + clamped_offset).alias("start"),
            (clamped_offset - offset).alias("early"),
            text,
        )

    last_offset = F.length("text") - window
    starts = F.sequence(
        first_offset.cast("long"), last_offset.cast("long"), F.lit(step).cast("long")
    )
    has_full_window = F.greatest(first_offset, F.lit(0)) <= last_offset
    return texts_df.select(
        "doc_id",
        "text_hash",
        F.inline(F.transform(F.when(has_full_window, starts), build_excerpt)),
    )


def _sample_keys(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sort keys of spans that start near the beginning of an excerpt, to avoid bias by span length."""
    for excerpts in slice_batches(batches, _SCAN_BYTES):
        data, offsets = flat_bytes(excerpts["text"])
        locations, positions = find_anchored_spans(excerpts, window)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        relative_starts = (
            positions - offsets[row_indices] + excerpts["early"].to_numpy()[row_indices]
        )
        is_sampled = (relative_starts > 0) & (relative_starts <= window // 2)
        keys = build_sort_keys(data, locations, positions, window)[is_sampled]
        yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})


def _select_splitters(step: int, sample_df: DataFrame, window: int) -> np.ndarray:
    """Return every ``step``-th key of the sorted sample, deduplicated."""
    ranked_df = with_position(sample_df.orderBy("key"))
    splitters_df = ranked_df.filter(F.col("position") % step == step - 1).select("key")
    return np.unique(
        np.array(splitters_df.toArrow()["key"].to_pylist(), sort_key_dtype(window))
    )


def _partition_sample(
    splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.array(batch["key"].to_pylist(), splitters.value.dtype)
        targets = np.searchsorted(splitters.value, keys)
        yield from _to_record_batches(
            (target, keys[indices].tobytes(), b"", b"")
            for target, indices in _group_by_target(targets)
        )


@releasing_memory
def _partition_into_ranges(
    splitters: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per range for each block of text."""
    for block in _chunk_by_size(
        slice_batches(batches, _SCAN_BYTES),
        lambda segments: segments.nbytes,
        _TEXT_BLOCK_BYTES,
    ):
        texts = [flat_bytes(segments["text"])[0] for segments in block]
        locations, local_positions = zip(
            *(find_anchored_spans(segments, window) for segments in block)
        )
        positions = list(
            map(np.add, local_positions, sizes_to_offsets(list(map(len, texts))))
        )
        payloads = _pack_payloads(
            splitters.value,
            *map(np.concatenate, (texts, locations, positions)),
            window,
            _SHUFFLE_LEVEL,
        )
        yield from _to_record_batches(
            (target, None, *content) for target, *content in payloads
        )


@releasing_memory
def _split_range(
    splitters: Broadcast, step: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a range at every ``step``-th sample key, yielding one payload per bucket for each block of input."""
    local_splitters = splitters.value[:0]
    for is_sample, rows in groupby(
        _iter_rows(batches), lambda row: row["keys"] is not None
    ):
        if is_sample:
            sample = np.frombuffer(
                b"".join(row["keys"] for row in rows), local_splitters.dtype
            )
            local_splitters = np.unique(np.sort(sample)[step - 1 :: step])
            continue
        for block in _chunk_by_size(
            rows,
            lambda row: zstandard.frame_content_size(row["texts"]),
            _SPAN_BLOCK_BYTES,
        ):
            range_id = block[0]["target"]
            lower = splitters.value[max(range_id - 1, 0) : range_id]
            upper = splitters.value[range_id : range_id + 1]
            bounds = [
                lower.tobytes(),
                *(
                    local_splitters[i : i + 1].tobytes()
                    for i in range(len(local_splitters))
                ),
                upper.tobytes(),
            ]
            locations, data = _unpack_payloads(block)
            payloads = _pack_payloads(
                local_splitters,
                data,
                locations,
                sizes_to_offsets(locations["size"])[:-1],
                window,
                _LOCAL_LEVEL,
            )
            yield from _to_record_batches(
                (i, bounds[i] + bounds[i + 1], *content) for i, *content in payloads
            )


def _pack_payloads(
    splitters: np.ndarray,
    data: np.ndarray,
    locations: np.ndarray,
    positions: np.ndarray,
    window: int,
    compression_level: int,
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the index, compressed locations and compressed span bytes of each non-empty interval between splitters.

    ``positions`` must be in ascending order.
    """
    ends, targets = positions + locations["size"], []
    for start in range(0, len(locations), _KEYS_PER_STEP):
        chunk = slice(start, start + _KEYS_PER_STEP)
        chunk_data = data[positions[start] : ends[chunk].max()]
        keys = build_sort_keys(
            chunk_data, locations[chunk], positions[chunk] - positions[start], window
        )
        targets.append(np.searchsorted(splitters, keys))
    compress = zstandard.ZstdCompressor(compression_level).compress
    text = memoryview(data)
    for target, indices in _group_by_target(np.concatenate(targets)):
        span_slices = map(slice, positions[indices].tolist(), ends[indices].tolist())
        yield target, compress(locations[indices].tobytes()), compress(
            b"".join(map(text.__getitem__, span_slices))
        )


def _unpack_payloads(payloads: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    locations, texts = (
        b"".join(decompress(payload[name]) for payload in payloads)
        for name in ("places", "texts")
    )
    return np.frombuffer(locations, LOCATION_DTYPE), np.frombuffer(texts, np.uint8)


def _group_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(targets, kind="stable")
    unique_targets, group_starts = np.unique(targets[order], return_index=True)
    return zip(unique_targets.tolist(), np.split(order, group_starts[1:]))


def _chunk_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int], max_bytes: int
) -> Iterator[list[Item]]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + size_of(item)) >= max_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in slice_batches(batches, column="texts")
        for row in batch.to_pylist()
    )


def _to_record_batches(payloads: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "target": pa.int32(),
            "keys": pa.binary(),
            "places": pa.binary(),
            "texts": pa.binary(),
        }
    )
    for chunk in _chunk_by_size(
        payloads,
        lambda payload: sum(len(part or b"") for part in payload[1:]),
        SLICE_BYTES,
    ):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
