"""Executor-side overlap detection using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is a hash of the words at a mask's 1 positions, ignoring those at its 0 positions. Seeds are shuffled in
*excerpts*, which carry just enough surrounding words to verify every window that contains the seed. Words are 64-bit
hashes, and zero is a padding value that never matches.

A hot seed shared by many items, such as one from a common instruction, would join every document containing it to all
of those items. To avoid this, its windows are *narrowed*. With at most three substitutions, one of a window's four
rarest words must match. The window is therefore indexed four times, each keyed by the seed plus one of those words,
with the rarer words zeroed out. Each variant either requires a word specific to its item, or has all such words zeroed
out and is then identical across the items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiltyard.llm.arrays import (
    to_binary_array,
    flat_bytes,
    sizes_to_offsets,
    scramble,
    expand_counts,
)
from tiltyard.llm.words import Words

FILTER_SHIFTS = (0, 6, 12, 18, 24, 30)
_TILE_WORDS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapRule:
    """An item overlaps a document if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. An item too short for this rule must match in full. The masks are validated to
    cover every overlap the rule accepts, so seeding introduces no false negatives.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1111011",
        "11011101",
        "1101000111",
        "1011100101",
        "111000010011",
    )

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window or any(
            mask != mask.strip("0") for mask in self.masks
        ):
            raise ValueError(
                "a window needs a word that is not substituted, and a mask must begin and end with a one"
            )
        seeds = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if all(
                seed & sum(1 << position for position in mismatches) for seed in seeds
            ):
                raise ValueError(
                    f"these masks miss some overlaps with {self.substitutions} substitutions"
                )

    @property
    def agreeing(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions


class Hits(NamedTuple):
    """Parallel arrays of seed hashes, their positions in a ``PaddedWords``, and their span lengths in words."""

    seeds: np.ndarray
    positions: np.ndarray
    spans: np.ndarray

    @classmethod
    def joined(cls, parts: list["Hits"]) -> "Hits":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> "Hits":
        return Hits(*(values[indices] for values in self))


class PaddedWords:
    """The concatenated word hashes of a batch of texts, with one window of zero padding around each text."""

    def __init__(self, words: Words, rule: OverlapRule):
        self.rule = rule
        self.sizes = np.diff(words.offsets)
        self.words = np.insert(words.hashes, np.repeat(words.offsets, rule.window), 0)
        self.starts = words.offsets[:-1] + rule.window * np.arange(
            1, len(words.offsets)
        )

    def texts(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def item_seeds(self) -> Hits:
        """Return every seed that fits within a text. A text too short for a window yields one contiguous seed."""
        text_idx, offsets = expand_counts(self.sizes)
        positions = self.starts[text_idx] + offsets
        sizes = self.sizes[text_idx]
        is_long = sizes >= self.rule.agreeing
        mask_positions = [
            (mask, positions[is_long & (offsets + len(mask) <= sizes)])
            for mask in self.rule.masks
        ]
        mask_positions += [
            ("1" * size, self.starts[self.sizes == size])
            for size in np.unique(sizes[~is_long])
        ]
        return Hits.joined(
            [
                Hits(self._seeds(mask)[starts], starts, np.full(len(starts), len(mask)))
                for mask, starts in mask_positions
            ]
        )

    def probes(self, bloom_filter: np.ndarray, short_sizes: list[int]) -> Hits:
        """Return the seeds that pass the Bloom filter, including narrowed variants of those it flags as hot."""
        parts = []
        for mask in {*self.rule.masks, *("1" * size for size in short_sizes)}:
            positions = probe_bloom_filter(bloom_filter, seeds := self._seeds(mask))
            positions = positions[self.words[positions] != 0]
            parts.append(
                Hits(seeds[positions], positions, np.full(len(positions), len(mask)))
            )
            hot_hits = parts[-1].take(
                probe_bloom_filter(bloom_filter, ~seeds[positions])
            )
            for offset in range(len(mask) - self.rule.window, self.rule.window):
                narrowed = self._narrowed(hot_hits, hot_hits.positions + offset)
                parts.append(
                    narrowed.take(probe_bloom_filter(bloom_filter, narrowed.seeds))
                )
        return Hits.joined(parts)

    def excerpts(self, hits: Hits) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Group hits into one excerpt per tile and return each one's text index, ``start``, ``words`` and ``seeds``.

        ``start`` is the excerpt's word offset within its text.
        """
        hits = hits.take(np.lexsort((hits.seeds, hits.positions)))
        tiles = (
            hits.positions
            - (hits.positions - self.starts[self.texts(hits.positions)]) % _TILE_WORDS
        )
        bounds = np.append(np.flatnonzero(np.diff(tiles, prepend=-1)), len(tiles))
        text_idx = self.texts(tiles[bounds[:-1]])
        starts = np.maximum(
            hits.positions[bounds[:-1]] - self.rule.window + 1, self.starts[text_idx]
        )
        stops = np.minimum(
            hits.positions[bounds[1:] - 1] + self.rule.window,
            (self.starts + self.sizes)[text_idx],
        )
        excerpt_idx, offsets = expand_counts(stops - starts)
        columns = _excerpt_columns(
            self.words[starts[excerpt_idx] + offsets],
            stops - starts,
            starts,
            hits,
            bounds,
        )
        return text_idx, {"start": starts - self.starts[text_idx], **columns}

    def narrowed_windows(
        self, hits: Hits, seed_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
        """Yield the narrowed variants of every window that contains a hit, as excerpts.

        ``seed_counts`` holds the number of occurrences of each hit's seed.
        """
        window = self.rule.window
        frequencies = np.zeros(len(self.words), np.int64)
        hit_idx, offsets = expand_counts(hits.spans)
        np.maximum.at(
            frequencies, hits.positions[hit_idx] + offsets, seed_counts[hit_idx]
        )

        text_idx = self.texts(hits.positions)
        min_starts = np.maximum(
            hits.positions + hits.spans - window, self.starts[text_idx]
        )
        max_starts = np.minimum(
            hits.positions,
            self.starts[text_idx] + np.maximum(self.sizes[text_idx] - window, 0),
        )
        hit_idx, offsets = expand_counts(max_starts - min_starts + 1)
        starts, counts = np.unique(min_starts[hit_idx] + offsets, return_counts=True)
        hits = hits.take(hit_idx[np.argsort(min_starts[hit_idx] + offsets)])

        window_positions = starts[:, None] + np.arange(window)
        words = self.words[window_positions]
        by_rarity = np.argsort(frequencies[window_positions], axis=1, kind="stable")
        for required_offsets in by_rarity.T[: self.rule.substitutions + 1]:
            narrowed = self._narrowed(
                hits, np.repeat(starts + required_offsets, counts)
            )
            sizes = np.full(len(starts), window)
            yield self.texts(starts), _excerpt_columns(
                words.flatten(), sizes, starts, narrowed, sizes_to_offsets(counts)
            )
            words[np.arange(len(starts)), required_offsets] = 0

    def _seeds(self, mask: str) -> np.ndarray:
        seeds = np.full(
            len(self.words) - len(mask) + 1, int(mask, 2) % 2**64, np.uint64
        )
        for offset in (position for position, bit in enumerate(mask) if bit == "1"):
            seeds *= _HASH_MULTIPLIER
            seeds += self.words[offset : offset + len(seeds)]
        return seeds

    def _narrowed(self, hits: Hits, positions: np.ndarray) -> Hits:
        offsets = (positions - hits.positions).astype(np.uint64)
        return hits._replace(
            seeds=scramble(hits.seeds + offsets) + self.words[positions]
        )


def probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter.

    A seed's high bits select a 64-bit block, and its low bits select the bits to test within that block.
    """
    blocks = bloom_filter.take(
        (seeds >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    candidates = np.arange(len(seeds))
    for shift in FILTER_SHIFTS:
        passed = np.flatnonzero(((blocks >> (seeds >> shift & 63)) & 1).astype(bool))
        candidates = candidates[passed]
        blocks = blocks[passed]
        seeds = seeds[passed]
    return candidates


def verify_overlaps(
    excerpts: pa.Array,
    passages: pa.Array,
    shifts: np.ndarray,
    min_matches: np.ndarray,
    window: int,
) -> pa.ListArray:
    """Align each passage to its excerpt at the given shift and return the excerpt positions of matching words.

    A match is reported only if it lies in a window with at least ``min_matches`` matching words.
    """
    (excerpt_bytes, excerpt_offsets), (passage_data, passage_offsets) = map(
        flat_bytes, (excerpts, passages)
    )
    pair_idx, word_offsets = expand_counts(np.diff(passage_offsets) // 8)
    positions = word_offsets + shifts[pair_idx]
    in_bounds = (positions >= 0) & (positions < np.diff(excerpt_offsets)[pair_idx] // 8)
    aligned_words = excerpt_bytes.view(np.uint64).take(
        excerpt_offsets[pair_idx] // 8 + positions, mode="clip"
    )
    passage_data = passage_data.view(np.uint64)
    is_match = in_bounds & (passage_data != 0) & (aligned_words == passage_data)
    pair_idx = pair_idx[is_match]
    positions = positions[is_match]

    last_idx = np.arange(len(pair_idx)) + min_matches[pair_idx] - 1
    first_idx = np.flatnonzero(last_idx < np.searchsorted(pair_idx, pair_idx, "right"))
    first_idx = first_idx[
        positions[last_idx[first_idx]] - positions[first_idx] < window
    ]
    window_ends = np.full(len(pair_idx), -1)
    window_ends[first_idx] = last_idx[first_idx]
    in_overlap = np.maximum.accumulate(window_ends) >= np.arange(len(pair_idx))
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_idx[in_overlap], np.arange(len(shifts) + 1)),
        positions[in_overlap],
    )


def _excerpt_columns(
    words: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    hits: Hits,
    bounds: np.ndarray,
) -> dict[str, pa.Array]:
    relative_positions = hits.positions - np.repeat(starts, np.diff(bounds))
    seeds = pa.StructArray.from_arrays(
        [hits.seeds.view(np.int64), relative_positions], ["seed", "place"]
    )
    return {
        "words": to_binary_array(words, 8 * sizes_to_offsets(sizes)),
        "seeds": pa.ListArray.from_arrays(bounds, seeds),
    }
