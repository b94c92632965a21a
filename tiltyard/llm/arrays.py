"""Helpers for processing Arrow columns as flat NumPy buffers inside a task."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded slices, so that task memory scales only with the largest single value."""
    for batch in batches:
        for chunk in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a function to size-bounded slices of ``texts`` and concatenate the results."""
    chunks = split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    return pa.concat_arrays([function(texts[chunk]) for chunk in chunks])


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a generator function to call ``release_memory`` after it finishes and its locals are freed."""

    @wraps(task)
    def wrapper(*args) -> Iterator:
        yield from task(*args)
        release_memory()

    return wrapper


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the total length."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view that reads each 8-byte sliding window as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of ``(i, k)`` for every index ``i`` and every ``k`` in ``range(counts[i])``."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(counts)[item_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists, and their start offsets followed by the total length."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the strings between consecutive offsets into one value per segment."""
    data, byte_offsets = flat_bytes(values)
    return to_binary_array(data, byte_offsets[offsets])


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode the values as dense integer codes, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class BatchMemoizer:
    """Memoizes a vectorized function, computing each distinct key once and caching the results across calls.

    Above ``capacity`` keys, all but the first ``capacity // 2`` are evicted, as frequent keys tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[pa.BinaryArray], pa.Array],
        capacity: int,
        max_bytes: int = 96 << 20,
    ):
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.binary())
        self._values = compute(self._keys)

    def __call__(self, keys: pa.BinaryArray) -> pa.Array:
        n_cached = (
            len(self._keys)
            if len(self._keys) <= self._capacity
            else self._capacity // 2
        )
        while (
            self._keys[:n_cached].nbytes + self._values[:n_cached].nbytes
            > self._max_bytes
        ):
            n_cached //= 2
        encoded = pa.concat_arrays([self._keys[:n_cached], keys]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values[:n_cached], self._compute(encoded.dictionary[n_cached:])]
        )
        self._keys, self._values = encoded.dictionary, values
        return values.take(encoded.indices[n_cached:])


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values to a uniform distribution with the SplitMix64 finalizer, using its published constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
