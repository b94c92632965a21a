"""Vectorized character classification and word hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiltyard.llm.arrays import (
    sliding_uint64_view,
    flat_bytes,
    sizes_to_offsets,
    scramble,
    expand_counts,
)

_SEPARATOR, _IN_WORD, _IDEOGRAPH = 1, 2, 3


class CharacterClassifier:
    """Maps each byte of UTF-8 text to its character's class, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._known = np.zeros(sys.maxunicode + 1, np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class (1 to 255) of each byte."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._known[code_points] == 0]):
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii_indices] = self._known[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    offsets: np.ndarray


class WordHasher:
    """Lowercases texts and hashes their words: runs of letters, marks and digits, or single ideographs or kana."""

    def __init__(self):
        self._classes = CharacterClassifier(_classify_character)

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        classes = self._classes.of_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (
            (classes[1:] == _IDEOGRAPH) & (data[1:] >= 0xC0)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(classes[boundaries[:-1]] != _SEPARATOR)
        starts = boundaries[word_segments]
        sizes = boundaries[word_segments + 1] - starts

        blocks = sliding_uint64_view(np.pad(data, (0, 8)))
        first_bytes = _keep_leading_bytes(blocks[starts], sizes)
        hashes = scramble(first_bytes)
        long_word_indices = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_word_indices] - 1) // 8
        word_indices, block_indices = expand_counts(extra_block_counts)
        word_indices = long_word_indices[word_indices]
        block_offsets = 8 * (block_indices + 1)
        block_hashes = scramble(
            _keep_leading_bytes(
                blocks[starts[word_indices] + block_offsets],
                sizes[word_indices] - block_offsets,
            )
        ) + block_offsets.view(np.uint64)
        hashes[long_word_indices] += np.add.reduceat(
            scramble(block_hashes), sizes_to_offsets(extra_block_counts)[:-1]
        )
        return Words(hashes, first_bytes, np.searchsorted(starts, offsets))


def _keep_leading_bytes(blocks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return blocks & (~np.uint64(0) >> (64 - 8 * np.minimum(sizes, 8)).view(np.uint64))


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _IDEOGRAPH
        if unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA"))
        else _IN_WORD
    )
