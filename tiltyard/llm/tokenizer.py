"""Broadcast Hugging Face ``tokenizers`` tokenizers to executors and encode each distinct word only once."""

import json
import os
from array import array
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tiltyard.llm.arrays import to_binary_array, flat_bytes
from tiltyard.llm.word_cache import WordCache

# A full cache uses about 100 MB per Python worker.
MAX_CACHED_WORDS = 1_300_000
_WORDS_PER_CALL = 128

# Split pattern and normalizers exactly as defined in the public word-level tokenizer files.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class SharedTokenizer:
    """A tokenizer file read on the driver and broadcast to executors. Its size is independent of the corpus.

    Truncation and padding are disabled and no special tokens are added, but special tokens in the text are encoded to
    their ids. The file is only parsed in tasks, because a process never releases the 50+ MB a parsed vocabulary uses.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Workers reuse their copy of a broadcast across tasks, so the loaded tokenizer and word cache persist with it.
        self._worker_state = spark.sparkContext.broadcast(
            {"source": Path(path).read_bytes()}
        )
        [metadata_row] = (
            spark.range(1, numPartitions=1)
            .mapInArrow(self._describe, "traits string")
            .collect()
        )
        metadata = json.loads(metadata_row.traits)
        self.special_strings = metadata["special_strings"]
        self.largest_id = metadata["largest_id"]
        self.is_byte_level = metadata["is_byte_level"]
        self._splits_at_words = self.is_byte_level or metadata["is_word_level"]
        self._word_end = metadata["word_end"] if metadata["is_word_level"] else None

    def load(self) -> Tokenizer:
        """Load a new ``Tokenizer`` instance, leaving parallelism to Spark by default."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._worker_state.value["source"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_type(self, *extra_ids: int) -> np.dtype:
        """Return the smallest little-endian dtype that fits every vocabulary id and ``extra_ids``."""
        return np.dtype(
            "<u2" if max([self.largest_id, *extra_ids]) < 1 << 16 else "<u4"
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets, ending with the total."""
        data, offsets = flat_bytes(texts)
        if self._word_end:
            # These tokenizers treat all whitespace the same, so a word encodes identically after a newline or a space.
            data = np.frombuffer(data.tobytes().replace(b"\n", b" "), np.uint8)
        boundaries = (
            find_word_boundaries(data, offsets)
            if self._splits_at_words
            else np.unique(offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._encode_words(words.dictionary)
            .cast(pa.large_binary())
            .take(words.indices)
        )
        token_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
        return np.insert(
            ids.view(np.uint32), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            metadata = _inspect_tokenizer(
                json.loads(self._worker_state.value["source"])
            )
            metadata["largest_id"] = max(self.load().get_vocab().values())
            yield pa.record_batch({"traits": [json.dumps(metadata)]})

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        state = self._worker_state.value
        if "encoder" not in state:
            state["encoder"] = WordCache(
                _WordEncoder(self.load(), self._word_end), MAX_CACHED_WORDS
            )
        return state["encoder"](words)


class _WordEncoder:
    """Encodes individual words to 32-bit token ids. Invalid UTF-8 is decoded as U+FFFD.

    If the vocabulary has an end-of-word suffix, alphabetic words are joined and encoded in batches. ASCII-only ones
    just need lowercasing, so they bypass the normalizers and split pattern and go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, word_end: str | None):
        self._tokenizer, self._ends_word = tokenizer, None
        if word_end:
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(word_end)
                ]
            ] = True
            self._model_alone = Tokenizer(tokenizer.model)
            self._model_alone.pre_tokenizer = WhitespaceSplit()

    def __call__(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._ends_word is None:
            return self._one_by_one(words)
        texts = pc.ascii_lower(pc.ascii_trim(words.view(pa.string()), " "))
        is_ascii_alpha = pc.ascii_is_alpha(texts).to_numpy(zero_copy_only=False)
        is_alpha = pc.match_substring_regex(texts, r"^\pL+$").to_numpy(
            zero_copy_only=False
        )
        ascii_indices, unicode_indices, other_indices = map(
            np.flatnonzero, (is_ascii_alpha, is_alpha & ~is_ascii_alpha, ~is_alpha)
        )
        encoded = [
            self._in_few_texts(self._model_alone, texts.take(ascii_indices)),
            self._in_few_texts(self._tokenizer, texts.take(unicode_indices)),
            self._one_by_one(words.take(other_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([ascii_indices, unicode_indices, other_indices]))
        )

    def _one_by_one(self, words: pa.BinaryArray) -> pa.BinaryArray:
        texts = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        encoded_batches = (
            _encode_to_bytes(self._tokenizer, list(batch))
            for batch in batched(texts, _WORDS_PER_CALL)
        )
        return pa.array(list(chain.from_iterable(encoded_batches)), pa.binary())

    def _in_few_texts(
        self, tokenizer: Tokenizer, words: pa.StringArray
    ) -> pa.BinaryArray:
        """Encode each batch of words as one joined text, which is cheaper than encoding them separately.

        Splitting the ids back into words requires exactly one end-of-word token per word. Otherwise, the batch falls
        back to per-word encoding.
        """
        encoded = [pa.array([], pa.binary())]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            ids = np.frombuffer(
                _encode_to_bytes(tokenizer, [" ".join(batch)])[0], np.uint32
            )
            end_offsets = 4 * np.flatnonzero(self._ends_word[ids]) + 4
            if len(end_offsets) == len(batch):
                encoded.append(to_binary_array(ids, np.append(0, end_offsets)))
            else:
                encoded.append(self._one_by_one(pa.array(batch, pa.binary())))
        return pa.concat_arrays(encoded)


def _encode_to_bytes(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-token spans.

    These are text boundaries, spaces before a visible character, and periods or commas after a lowercase ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Non-ASCII Unicode whitespace starts with the UTF-8 byte C2, E1, E2 or E3.
    is_visible = (
        (next_bytes > ord(" "))
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (prev_bytes == ord(" ")) & is_visible
    is_boundary[1:-1] |= (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _inspect_tokenizer(config: dict) -> dict:
    return {
        "special_strings": [token["content"] for token in config["added_tokens"]],
        "is_byte_level": is_byte_level(config),
        "is_word_level": _has_plain_special_tokens(config) and _is_word_level(config),
        "word_end": config["model"].get("end_of_word_suffix"),
    }


def _has_plain_special_tokens(config: dict) -> bool:
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )


def is_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level pre-tokenizer without normalizing the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_standard and not config["normalizer"] and _has_plain_special_tokens(config)
    )


def _is_word_level(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    )
