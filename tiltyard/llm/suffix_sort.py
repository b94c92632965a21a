"""Per-task suffix array operations: select suffixes, sort a bucket of them and compare adjacent ones.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the position whose next eight bytes
have the lowest hash, so equal windows have their anchors at the same offset. Consecutive windows that share an anchor
form a *span*, which is sent to the bucket of the suffix at that anchor. Every window in the corpus is therefore
compared with its duplicates, although only about one suffix in ninety is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tiltyard.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    flat_bytes,
    sizes_to_offsets,
    scramble,
    expand_counts,
)

PREFIX_BYTES = 16

# Location of a span. ``anchor`` and ``size`` are relative to ``start``; ``echo`` is the length of the periodic
# run beginning at ``start`` if the span was found to repeat immediately, and zero otherwise.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("anchor", "<i2"),
        ("size", "<i2"),
        ("echo", "<i4"),
    ]
)


def find_anchored_spans(
    segments: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations of all spans and their positions in the concatenated texts.

    Segments must be at least ``window`` bytes long.
    """
    data, offsets = flat_bytes(segments["text"])
    minimizers = _window_minimizers(data, window)
    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    stops = offsets[1:] - window + 1
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = np.flatnonzero(boundaries[:-1] < stops[rows])
    positions, rows, counts = (
        boundaries[in_bounds],
        rows[in_bounds],
        np.diff(boundaries)[in_bounds],
    )

    locations = np.zeros(len(rows), LOCATION_DTYPE)
    locations["doc_id"], locations["text_hash"] = (
        segments[name].to_numpy()[rows] for name in ("doc_id", "text_hash")
    )
    locations["start"] = segments["start"].to_numpy()[rows] + positions - offsets[rows]
    locations["anchor"] = (minimizers[positions] & 0xFFFFFFFF).view(
        np.int64
    ) - positions
    locations["size"] = counts + window - 1

    # Text with a short period would yield one span per period. Keep the first and store the run length in ``echo``.
    hashes = minimizers[positions] >> 32
    candidates = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1])
        & (counts[1:] == counts[:-1])
        & (rows[1:] == rows[:-1])
    )
    repeats_previous = np.zeros(len(rows), bool)
    text = data.tobytes()
    repeats_previous[candidates] = [
        text.startswith(text[pos : pos + period + window - 1], pos - period)
        for pos, period in zip(
            positions[candidates].tolist(), counts[candidates].tolist()
        )
    ]
    run_starts = np.flatnonzero(~repeats_previous)
    run_ends = np.append(run_starts[1:], len(rows)) - 1
    locations["echo"][run_starts] = (
        positions[run_ends] + locations["size"][run_ends] - positions[run_starts]
    ) * (run_ends > run_starts)
    return locations[run_starts], positions[run_starts]


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash (upper 32 bits) packed with that hash's first position (lower 32 bits)."""
    packed = sliding_uint64_view(data) + np.uint64(0x2545F4914F6CDD1D)
    packed *= np.uint64(0x9E3779B97F4A7C15)
    packed.view("<u4")[::2] = np.arange(len(packed), dtype=np.uint32)
    num_candidates = window - PREFIX_BYTES + 1
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    return packed[: len(data) - window + 1]


def sort_key_dtype(window: int) -> np.dtype:
    """Return the dtype of a sort key: ``window`` bytes followed by an eight-byte salt."""
    return np.dtype(f"S{window + 8}")


def build_sort_keys(
    data: np.ndarray, locations: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Build each span's key: its bytes from the anchor, zero-padded, plus a salt so splitters can divide equal suffixes."""
    keys = sliding_window_view(np.pad(data, (0, window + 8)), window + 8)[
        positions + locations["anchor"]
    ]
    keys *= (
        np.arange(window + 8, dtype=np.int16)
        < (locations["size"] - locations["anchor"])[:, None]
    )
    salts = scramble(
        scramble((locations["doc_id"] ^ locations["text_hash"]).view(np.uint64))
        + locations["start"].view("<u4")
    )
    keys[:, window:] = salts.view(np.uint8).reshape(-1, 8)
    return keys.view(sort_key_dtype(window)).ravel()


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes (Bentley and Sedgewick, 1997).

    Returns the sort order and, in that order, whether each suffix differs from its predecessor and an upper bound on
    its longest common prefix (LCP) with any other suffix. Each pass splits every unsorted partition three ways,
    comparing eight bytes at that partition's current depth.
    """
    words = sliding_uint64_view(data, ">")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    depth = np.zeros(len(starts), np.int64)
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    active = order.copy()
    while len(
        active := active[
            ~(is_boundary[active] & is_boundary[active + 1]) & (depth[active] < length)
        ]
    ):
        suffixes = order[active]
        active_depth = depth[active]
        keys = words[starts[suffixes] + np.minimum(active_depth, length - 8)].astype(
            np.uint64
        )
        partition_starts = np.flatnonzero(is_boundary[active])
        sizes = np.diff(partition_starts, append=len(active))
        pivots = np.repeat(keys[partition_starts + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * partition_starts, sizes) + (keys >= pivots) + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active], depth[active] = (
            suffixes[permutation],
            active_depth + 8 * (keys == pivots)[permutation],
        )
        is_boundary[active[1:]] = np.diff(partition_ids[permutation]) != 0
    return order, is_boundary[:-1], np.minimum(depth + 7, length)


@dataclass(frozen=True)
class BucketRepeats:
    """The repeats within a bucket, and the distinct windows that may have duplicates in other buckets.

    Both ``repeats`` and ``undecided`` hold rows of (span index, offset within the span, length).
    """

    repeats: np.ndarray
    undecided: np.ndarray
    undecided_bytes: pa.BinaryArray


def find_bucket_repeats(
    texts: pa.Array, locations: np.ndarray, splitters: np.ndarray, window: int
) -> BucketRepeats:
    """Find every window that occurs more than once among the spans of the bucket bounded by ``splitters``."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    repeated_spans = np.flatnonzero((counts[codes] > 1) | (locations["echo"] > 0))
    full_repeats = np.column_stack(
        [
            repeated_spans,
            np.zeros_like(repeated_spans),
            np.maximum(locations["size"], locations["echo"])[repeated_spans],
        ]
    )

    data, offsets = flat_bytes(encoded.dictionary)
    data = np.pad(data, (0, window))
    anchors = locations["anchor"][first_indices].astype(np.int64)
    order, _, sorted_lcp_bound = multikey_quicksort(
        data, offsets[:-1] + anchors, window
    )
    lcp_bound = np.empty_like(sorted_lcp_bound)
    lcp_bound[order] = sorted_lcp_bound
    splitter_lcp = _common_prefix_with_splitters(
        data, offsets[:-1] + anchors, splitters, window
    )

    # A window can have a duplicate only if its bytes from the anchor onward are also a prefix of another suffix.
    candidate_counts = np.maximum(lcp_bound, splitter_lcp) + anchors - window + 1
    span_index, offset = expand_counts(
        np.clip(candidate_counts, 0, np.diff(offsets) - window + 1)
    )
    starts = offsets[span_index] + offset
    order, is_new, _ = multikey_quicksort(data, starts, window)
    repeated = np.sort(order[~(is_new & np.roll(is_new, -1))])
    run_starts = np.flatnonzero(np.diff(starts[repeated], prepend=-2) != 1)
    lengths = np.diff(run_starts, append=len(repeated)) + window - 1
    partial_repeats = np.column_stack(
        [
            first_indices[span_index[repeated[run_starts]]],
            offset[repeated[run_starts]],
            lengths,
        ]
    )

    distinct = order[is_new]
    unresolved = distinct[
        (offset + window - anchors[span_index] <= splitter_lcp[span_index])[distinct]
    ]
    sizes = np.full(len(unresolved), window)
    return BucketRepeats(
        np.concatenate([full_repeats, partial_repeats]),
        np.column_stack(
            [first_indices[span_index[unresolved]], offset[unresolved], sizes]
        ),
        to_binary_array(
            sliding_window_view(data, window)[starts[unresolved]].ravel(),
            sizes_to_offsets(sizes),
        ),
    )


def _common_prefix_with_splitters(
    data: np.ndarray, starts: np.ndarray, splitters: np.ndarray, window: int
) -> np.ndarray:
    lcp = np.zeros(len(starts), np.int64)
    prefixes = sliding_uint64_view(data)[starts]
    for splitter in splitters.view(np.uint8).reshape(-1, window + 8):
        candidates = np.flatnonzero(prefixes == sliding_uint64_view(splitter)[0])
        is_equal = (
            sliding_window_view(data, window)[starts[candidates]] == splitter[:window]
        )
        lcp[candidates] = np.maximum(
            lcp[candidates],
            np.where(is_equal.all(axis=1), window, is_equal.argmin(axis=1)),
        )
    return lcp
