"""What one task does to align two tokenizations of the same texts.

Where both tokenizers begin a space-marked token at the same byte, both have also just ended one, so no group crosses
that *anchor*. The anchors cut a text into *windows* of about a word. A window's groups and links depend on nothing but
its two tuples of ids, so they are worked out once and then looked up.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tiltyard.llm.arrays import (
    BatchMemoizer,
    to_binary_array,
    flat_bytes,
    flat_lists,
    concat_segments,
    sizes_to_offsets,
    segment_sums,
    expand_counts,
)
from tiltyard.llm.spelling import ID_LIST_TYPE, SpellingTokenizer

MAX_CACHED_WINDOWS = 250_000
# A pair of ids is packed into one integer, with the second tokenizer's id in the low ID_BITS bits.
ID_BITS = 21
_TUPLE_DELIMITER = np.int32(-1).tobytes()
_SEPARATORS = ",|;"


class TokenAligner:
    """Aligns the tokens of ``a`` with those of ``b``, using a bounded cache of aligned windows."""

    def __init__(self, a: SpellingTokenizer, b: SpellingTokenizer):
        if (vocab_size := max(len(a.sizes), len(b.sizes))) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS:,} ids")
        self._a, self._b = a, b
        self._labels = pa.array(
            (
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in _SEPARATORS
            ),
            pa.binary(),
        )
        self._windows = BatchMemoizer(self._align_windows, MAX_CACHED_WINDOWS)

    def __call__(self, texts: pa.BinaryArray) -> dict[str, pa.Array | np.ndarray]:
        """Compute the columns documented in ``alignment.align_tokens``."""
        (ids_a, text_offsets_a), (ids_b, text_offsets_b) = map(
            flat_lists, self._tokenize(texts)
        )
        anchors_a, anchors_b = self._anchors(ids_a, ids_b)
        window_ids = [
            to_binary_array(ids, ids.itemsize * anchors)
            for ids, anchors in ((ids_a, anchors_a), (ids_b, anchors_b))
        ]
        windows = self._windows(
            pc.binary_join_element_wise(*window_ids, _TUPLE_DELIMITER)
        )

        window_offsets = np.searchsorted(anchors_a, text_offsets_a)
        (pairs, link_offsets), (counts, _) = flat_lists(
            windows.field("pairs")
        ), flat_lists(windows.field("times"))
        return {
            "n_a": np.diff(text_offsets_a),
            "n_b": np.diff(text_offsets_b),
            "n_groups": segment_sums(
                windows.field("n_groups").to_numpy(), window_offsets
            ),
            "n_links": segment_sums(counts, link_offsets[window_offsets]),
            "groups": pc.ascii_rtrim(
                concat_segments(windows.field("groups"), window_offsets).view(
                    pa.string()
                ),
                ";",
            ),
            "links": pack_links(pairs, counts, link_offsets[window_offsets]),
        }

    def _tokenize(self, texts: pa.BinaryArray) -> list[pa.ListArray]:
        """Encode each text, prefixed with a space, with both tokenizers.

        Both id lists are empty if the text is empty or either encoding does not round-trip exactly.
        """
        prefixed = pc.binary_join_element_wise(b"", texts, b" ")
        ids_a = self._a.encode(prefixed)
        ids_b = self._b.encode(prefixed)
        is_lossless = pc.and_(
            pc.equal(self._a.spell(ids_a), prefixed),
            pc.equal(self._b.spell(ids_b), prefixed),
        )
        is_valid = pc.and_(is_lossless, pc.not_equal(texts, b""))
        return [
            pc.if_else(is_valid, ids, pa.scalar([], ID_LIST_TYPE))
            for ids in (ids_a, ids_b)
        ]

    def _anchors(self, ids_a: np.ndarray, ids_b: np.ndarray) -> list[np.ndarray]:
        """Return, for each tokenizer, the indices of tokens that start a window, followed by the token count."""
        sides = [(self._a, ids_a), (self._b, ids_b)]
        word_starts = [
            np.flatnonzero(np.append(tokenizer.opens_word[ids], True))
            for tokenizer, ids in sides
        ]
        byte_offsets = [
            sizes_to_offsets(tokenizer.sizes[ids])[indices]
            for (tokenizer, ids), indices in zip(sides, word_starts)
        ]
        start_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
        for positions in byte_offsets:
            start_counts[positions] += 1
        return [
            indices[start_counts[positions] == 2]
            for indices, positions in zip(word_starts, byte_offsets)
        ]

    def _align_windows(self, keys: pa.BinaryArray) -> pa.StructArray:
        """Compute the groups and links of each window, keyed by its two delimiter-separated id sequences."""
        data, offsets = flat_bytes(keys)
        ids, offsets = data.view(np.int32), offsets // 4
        delimiter_indices = np.flatnonzero(ids < 0)
        side = np.arange(len(ids)) - np.repeat(delimiter_indices, np.diff(offsets))
        ids_a, ids_b = ids[side < 0], ids[side > 0]
        ends_a = sizes_to_offsets(self._a.sizes[ids_a])[1:]
        ends_b = sizes_to_offsets(self._b.sizes[ids_b])[1:]
        shared_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups_a = np.searchsorted(shared_ends, ends_a)
        groups_b = np.searchsorted(shared_ends, ends_b)
        group_offsets = np.append(groups_a, len(shared_ends))[
            sizes_to_offsets(delimiter_indices - offsets[:-1])
        ]

        group_side_keys = np.concatenate([2 * groups_a, 2 * groups_b + 1])
        order = np.argsort(group_side_keys, kind="stable")
        separator_indices = (np.diff(group_side_keys[order], append=-1) != 0) * (
            1 + group_side_keys[order] % 2
        )
        labels = self._labels.take(
            len(_SEPARATORS) * np.concatenate([ids_a, ids_b])[order] + separator_indices
        )

        groups, pairs, counts = _count_links(
            groups_a << ID_BITS | ids_a, groups_b << ID_BITS | ids_b
        )
        link_offsets = np.searchsorted(groups, group_offsets)
        columns = {
            "n_groups": np.diff(group_offsets),
            "groups": concat_segments(labels, offsets - np.arange(len(offsets))),
            "pairs": pa.ListArray.from_arrays(link_offsets, pairs),
            "times": pa.ListArray.from_arrays(link_offsets, counts),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def pack_links(
    pairs: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Serialize each text's distinct pairs and their link counts, byte-shuffled and compressed."""
    keys = (
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 2 * ID_BITS | pairs
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    table = np.column_stack(
        [
            pairs[order[run_starts]],
            segment_sums(counts[order], np.append(run_starts, len(keys))),
        ]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = np.split(
        table.astype("<i8").view(np.uint8), np.searchsorted(run_starts, offsets[1:-1])
    )
    return pa.array([compress(part.tobytes("F")) for part in parts], pa.binary())


def unpack_links(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize ``pack_links`` output into concatenated pairs, their per-text link counts, and text offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(blob), np.uint8).reshape(16, -1)
        for blob in packed.to_pylist()
    ]
    table = np.frombuffer(b"".join(part.tobytes("F") for part in parts), "<i8")
    return (
        table[::2].copy(),
        table[1::2].copy(),
        sizes_to_offsets([part.shape[1] for part in parts]),
    )


def _count_links(
    tokens_a: np.ndarray, tokens_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return groups, id pairs and link counts, given tokens that each pack a group and an id into one integer.

    Duplicate ids within a group are aggregated first, to avoid quadratic cost on long runs with no shared boundary.
    """
    (unique_a, counts_a), (unique_b, counts_b) = (
        np.unique(tokens, return_counts=True) for tokens in (tokens_a, tokens_b)
    )
    (groups_a, ids_a), (groups_b, ids_b) = (
        np.divmod(packed, 1 << ID_BITS) for packed in (unique_a, unique_b)
    )
    group_sizes_b = np.bincount(groups_b)
    indices_a, index_in_group = expand_counts(group_sizes_b[groups_a])
    indices_b = sizes_to_offsets(group_sizes_b)[groups_a[indices_a]] + index_in_group
    return (
        groups_a[indices_a],
        ids_a[indices_a] << ID_BITS | ids_b[indices_b],
        counts_a[indices_a] * counts_b[indices_b],
    )
