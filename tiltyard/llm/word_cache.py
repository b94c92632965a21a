"""An array-backed cache that maps short words to byte strings, using far less memory than a dict."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tiltyard.llm.arrays import to_binary_array, flat_bytes, scramble

# A key is the zero-padded word, with its length stored in the last byte.
KEY_BYTES = 24
_SLOTS_PER_WORD = 8
_VALUE_BYTES_PER_WORD = 24


class WordCache:
    """Memoizes a vectorized function of words, evaluating it only on cache misses.

    Each word hashes to a single slot, and lookups compare the full key. An occupied slot is not evicted on collision.
    Words too long for a key are not cached. The whole cache is cleared when it reaches ``capacity`` words or fills its
    value buffer.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.BinaryArray], capacity: int
    ):
        self._compute = compute
        self._entries = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        self._keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._values = np.zeros(_VALUE_BYTES_PER_WORD * capacity, np.uint8)
        # Entry 0 marks an empty slot.
        self._count = 1

    def __call__(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the result for each word. Deduplicate ``words`` first, or repeated misses are each computed."""
        data, offsets = flat_bytes(words)
        sizes = np.diff(offsets)
        keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.arange(KEY_BYTES) < sizes[:, None]
        keys[:, -1] = np.minimum(sizes, KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = scramble(
            scramble(scramble(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        ) % len(self._entries)
        entries = self._entries[slots]
        is_hit = (entries > 0) & (self._keys[entries] == keys).all(axis=1)

        cached = to_binary_array(self._values, self._offsets[: self._count + 1]).take(
            entries[is_hit]
        )
        computed = self._compute(words.filter(~is_hit))
        should_cache = (entries == 0) & (sizes < KEY_BYTES)
        self._remember(
            slots[should_cache],
            keys[should_cache],
            computed.filter(should_cache[~is_hit]),
        )
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(result_indices)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, values: pa.BinaryArray
    ) -> None:
        data, offsets = flat_bytes(values)
        start = self._count
        stop = self._count + len(slots)
        used_bytes = int(self._offsets[self._count])
        if stop > len(self._keys) or used_bytes + len(data) > len(self._values):
            self._entries[:], self._count = 0, 1
            return
        self._entries[slots], self._keys[start:stop] = np.arange(start, stop), keys
        (
            self._offsets[start : stop + 1],
            self._values[used_bytes : used_bytes + len(data)],
        ) = (used_bytes + offsets, data)
        self._count = stop
