"""Executor-side tokenizers in which every token decodes to a known byte string.

Both implementations expect texts with a leading space, which a SentencePiece model would otherwise add itself. Texts
are split at boundaries that no token can span, and the underlying library encodes each distinct part only once. This
produces the same token ids as encoding the whole text.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tiltyard.llm.arrays import (
    BatchMemoizer,
    to_binary_array,
    flat_bytes,
    flat_lists,
    concat_segments,
)
from tiltyard.llm.tokenizer import is_byte_level, find_word_boundaries

MAX_CACHED_PARTS = 600_000
ID_LIST_TYPE = pa.list_(pa.int32())
_PARTS_PER_CALL = 512
_SPACE_MARKER = "▁"
# Whitespace and characters used to detect whether a model normalizes its input.
_PROBE_TEXT = "  ﬁ\t é A\n "


class SpellingTokenizer(ABC):
    """Base tokenizer with per-token bytes (``token_bytes``), length (``sizes``) and word-start flag (``opens_word``)."""

    def __init__(self, token_bytes: Iterable[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.sizes = pc.binary_length(self.token_bytes).to_numpy()
        self.opens_word = pc.starts_with(self.token_bytes, " ").to_numpy(
            zero_copy_only=False
        )
        self._ids_of = BatchMemoizer(self._encode_parts, MAX_CACHED_PARTS)

    @staticmethod
    def load(name: str, content: bytes) -> "SpellingTokenizer":
        """Load a tokenizer from file contents: byte-level BPE if ``name`` ends in ``.json``, else SentencePiece."""
        return (
            _ByteLevelEncoder(content)
            if name.endswith(".json")
            else _SentencePieceEncoder(content)
        )

    def encode(self, spaced_texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Special token strings are treated as plain text, and no special ids are added."""
        data, offsets = flat_bytes(spaced_texts)
        split_points = self._cuts(data, offsets)
        ids, starts = flat_lists(self._ids_of(to_binary_array(data, split_points)))
        return pa.ListArray.from_arrays(
            starts[np.searchsorted(split_points, offsets)], ids
        )

    def spell(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = flat_lists(id_lists)
        return concat_segments(self.token_bytes.take(ids), offsets)

    def _encode_parts(self, parts: pa.BinaryArray) -> pa.ListArray:
        batches = batched(
            parts.cast(pa.string()).to_numpy(zero_copy_only=False), _PARTS_PER_CALL
        )
        ids = [pa.array(self._library_ids(batch), ID_LIST_TYPE) for batch in batches]
        return pa.chunked_array(ids, ID_LIST_TYPE).combine_chunks()

    @abstractmethod
    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted split points that no token spans, including the text ``offsets``."""

    @abstractmethod
    def _library_ids(self, parts: Sequence[str]) -> list[list[int]]:
        """Encode each part between two split points to the token ids it would have within the full text."""


class _ByteLevelEncoder(SpellingTokenizer):
    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._splits_at_words = is_byte_level(json.loads(content))
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = True
        # The vocabulary stores visible Latin-1 bytes as is and remaps the rest, in order, starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin1 = dict(enumerate(remapped_bytes, 0x100))
        tokens = map(
            self._library.id_to_token,
            range(max(self._library.get_vocab().values()) + 1),
        )
        super().__init__(
            (token or "").translate(to_latin1).encode("latin-1", "replace")
            for token in tokens
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return find_word_boundaries(data, offsets) if self._splits_at_words else offsets

    def _library_ids(self, parts: Sequence[str]) -> list[list[int]]:
        return [
            result.ids
            for result in self._library.encode_batch_fast(
                list(parts), add_special_tokens=False
            )
        ]


class _SentencePieceEncoder(SpellingTokenizer):
    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)
        super().__init__(map(self._piece_bytes, range(self._library.vocab_size())))
        data, offsets = flat_bytes(self.token_bytes)
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[data[inner_positions - 1], data[inner_positions]] = False
        # A character that never merges with the next one can be prepended as a sentinel to absorb the added space.
        sentinel_candidates = np.flatnonzero(self._can_cut[1:128].all(axis=1)) + 1
        preserves_text = self._library.normalize(
            _PROBE_TEXT
        ) == f" {_PROBE_TEXT}".replace(" ", _SPACE_MARKER)
        self._shield = (
            chr(sentinel_candidates[0])
            if preserves_text and len(sentinel_candidates)
            else None
        )
        self._can_cut[:, 0x80:0xC0] = False

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._library.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._library.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._shield:
            is_split_point[1:-1] = self._can_cut.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
        is_split_point[offsets] = True
        return np.flatnonzero(is_split_point)

    def _library_ids(self, parts: Sequence[str]) -> list[list[int]]:
        if not self._shield:
            return self._library.encode([text[1:] for text in parts], num_threads=1)
        prefix_length = len(self._library.encode(self._shield))
        return [
            ids[prefix_length:]
            for ids in self._library.encode(
                [self._shield + part for part in parts], num_threads=1
            )
        ]
