"""Compute exact token counts without materializing token ids.

A byte-level tokenizer splits text into pre-tokens and applies merges only within each one. Tokens are therefore counted
once per distinct pre-token in the corpus, and a document's count is the sum weighted by its pre-token frequencies.

The join between term frequencies and the vocabulary is split by frequency to avoid skew. Common pre-tokens, which would
be hot keys, are broadcast up to a fixed limit and summed map-side. The rest go through a shuffle join. The result does
not depend on the split.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers.pre_tokenizers import ByteLevel

from tiltyard.llm.arrays import (
    to_binary_array,
    flat_bytes,
    sizes_to_offsets,
    slice_batches,
)
from tiltyard.llm.corpus import document_id, valid_utf8_text
from tiltyard.llm.tokenizer import SharedTokenizer
from tiltyard.llm.words import CharacterClassifier
from tiltyard.sinks.scratch import materialize

COMMON_PRE_TOKENS = 1_000_000
COMMON_PRE_TOKEN_BYTES = 32
_BLOCK_BYTES = 20 << 20

_LETTER, _NUMBER, _SYMBOL, _SPACE = 1, 2, 3, 4
# Suffixes that form a separate pre-token with a leading apostrophe in the byte-level split pattern.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_TERMS_SCHEMA = pa.schema(
    {
        "row": "int64",
        "doc_id": "int64",
        "n_bytes": "int64",
        "pre_token": "binary",
        "uses": "int64",
    }
)


def count_tokens(
    documents_df: DataFrame, tokenizer_file: str, common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE ``tokenizers`` file.

    Null and empty texts have zero tokens, a special token in a text counts as one, and nothing is added or truncated.
    Invalid UTF-8 bytes count as U+FFFD. Duplicate rows and rows with null ids are preserved; extra columns are
    ignored. At most ``common`` pre-tokens, each up to 32 bytes long, are broadcast.
    """
    spark = documents_df.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    if not tokenizer.is_byte_level:
        raise ValueError(
            f"{tokenizer_file} is no byte-level tokenizer with the standard split pattern"
        )
    # Row ids distinguish duplicate rows. A single task writes all terms of a row, so a retry can safely reassign ids.
    texts = documents_df.select(
        F.monotonically_increasing_id().alias("row"), document_id(), valid_utf8_text()
    )
    vocabulary_df = materialize(
        texts.select("text")
        .mapInArrow(
            partial(_count_pre_tokens, tokenizer.special_strings),
            "pre_token binary, uses long",
        )
        .groupBy("pre_token")
        .agg(F.floor(4 * F.log2(F.sum("uses"))).alias("commonness"))
        .mapInArrow(
            partial(_count_pieces, tokenizer),
            "pre_token binary, commonness long, pieces int",
        )
    )
    common_lookup = spark.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary_df, common)
    )
    compute_frequencies = partial(
        _compute_term_frequencies, tokenizer.special_strings, common_lookup
    )
    terms_df = materialize(
        texts.mapInArrow(compute_frequencies, from_arrow_schema(_TERMS_SCHEMA))
    )

    common_counts_df = terms_df.where("pre_token IS NULL").selectExpr(
        "row", "doc_id", "n_bytes", "uses AS tokens"
    )
    rare_counts_df = terms_df.join(vocabulary_df, "pre_token").selectExpr(
        "row", "uses * pieces AS tokens"
    )
    return (
        common_counts_df.unionByName(rare_counts_df, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("tokens").alias("n_tokens"),
        )
        .drop("row")
    )


class PreTokenizer:
    """Split texts like the byte-level split pattern, using ``tokenizers`` to classify letters, numbers and spaces."""

    def __init__(self, special_strings: list[str]):
        self._special_strings = sorted(special_strings, key=len, reverse=True)
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = CharacterClassifier(self._classify)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as bytes. A special token is a single pre-token."""
        data, offsets = flat_bytes(texts)
        special_spans = self._find_specials(texts, offsets)
        is_boundary = self._cuts(data, np.union1d(offsets, special_spans))
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets), to_binary_array(data, boundaries)
        )

    def _classify(self, character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
            if len(self._library.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    def _find_specials(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special_strings:
            pattern = "|".join(map(re.escape, self._special_strings))
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                matches = re.finditer(pattern.encode(), texts[row].as_py().encode())
                spans += [offsets[row] + match.span() for match in matches]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        classes = self._classes.of_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[hard_boundaries] = False
        # The last character of a non-trailing whitespace run is its own pre-token, or joins the next if it is a space.
        last_whitespace = np.flatnonzero(is_boundary[1:] & (classes == _SPACE))
        is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = is_boundary[hard_boundaries] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        remaining_bytes = (
            hard_boundaries[np.searchsorted(hard_boundaries, apostrophes, "right")]
            - apostrophes
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes[remaining_bytes > len(suffix)]
            for offset, byte in enumerate(suffix, 1):
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary


def _collect_common_pre_tokens(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    candidates_df = vocabulary_df.where(F.length("pre_token") <= COMMON_PRE_TOKEN_BYTES)
    running_total = 0
    for frequency_bin, count in sorted(
        candidates_df.groupBy("commonness").count().collect(), reverse=True
    ):
        if (running_total := running_total + count) > limit:
            candidates_df = candidates_df.where(F.col("commonness") > frequency_bin)
            break
    return candidates_df.select("pre_token", "pieces").toArrow().combine_chunks()


def _count_pre_tokens(
    special_strings: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenize = PreTokenizer(special_strings)
    for block in slice_batches(batches, _BLOCK_BYTES):
        counts = pc.value_counts(
            pa.chunked_array(
                [pre_tokenize(chunk["text"]).values for chunk in slice_batches([block])]
            )
        )
        yield pa.record_batch(counts.flatten(), ["pre_token", "uses"])


def _count_pieces(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.load()
    encoder.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    for batch in batches:
        encodings = encoder.encode_batch_fast(
            batch["pre_token"].cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        yield batch.append_column("pieces", pa.array(map(len, encodings), pa.int32()))


def _compute_term_frequencies(
    special_strings: list[str], known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and rare pre-token, plus one summary row per document.

    The summary row has a null ``pre_token``, and its ``uses`` is the total token count of the common pre-tokens.
    """
    pre_tokenize = PreTokenizer(special_strings)
    common = known.value["pre_token"].cast(pa.binary())
    token_counts = np.append(known.value["pieces"].to_numpy(), 0)
    for block in slice_batches(batches, _BLOCK_BYTES):
        chunks = [
            (chunk, pre_tokenize(chunk["text"])) for chunk in slice_batches([block])
        ]
        indices = pc.index_in(
            pa.chunked_array([pre_tokens.values for _, pre_tokens in chunks]), common
        )
        for chunk, pre_tokens in chunks:
            chunk_indices = indices[: len(pre_tokens.values)]
            indices = indices[len(pre_tokens.values) :]
            counts = token_counts[chunk_indices.fill_null(-1).to_numpy()]
            offsets = pre_tokens.offsets.to_numpy()
            n_bytes = pc.binary_length(chunk["text"])
            common_totals = pa.array(np.diff(sizes_to_offsets(counts)[offsets]))
            yield _build_terms_batch(
                row=chunk["row"],
                doc_id=chunk["doc_id"],
                n_bytes=n_bytes,
                uses=common_totals,
            )

            rare_positions = np.flatnonzero(chunk_indices.is_null())
            rare_terms = pa.table(
                {
                    "row": np.searchsorted(offsets, rare_positions, "right") - 1,
                    "text": pre_tokens.values.take(rare_positions),
                }
            )
            for freqs in (
                rare_terms.group_by(["row", "text"], use_threads=False)
                .aggregate([([], "count_all")])
                .to_batches()
            ):
                yield _build_terms_batch(
                    row=chunk["row"].take(freqs["row"]),
                    pre_token=freqs["text"],
                    uses=freqs["count_all"],
                )


def _build_terms_batch(**columns: pa.Array) -> pa.RecordBatch:
    """Build a record batch matching ``_TERMS_SCHEMA``, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["row"]))
    return pa.record_batch(
        [columns.get(field.name, nulls).cast(field.type) for field in _TERMS_SCHEMA],
        schema=_TERMS_SCHEMA,
    )
