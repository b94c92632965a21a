"""Text metrics used by the quality rules: word counts, repetition counts and compression ratios."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import (
    flat_bytes,
    factorize,
    sizes_to_offsets,
    slice_batches,
    segment_sums,
    expand_counts,
)
from tiltyard.llm.corpus import document_id, text_hash, valid_utf8_text

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COMPRESSION_LEVEL = 3
_METRICS_SCHEMA = (
    f"doc_id long, text_hash long, kind string, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, "
    "n_bytes long, ratio double, chunk_ratios array<double>"
)


def compute_text_metrics(
    documents: DataFrame, chunk_bytes: int, kind: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``kind``, ``COUNT_COLUMNS``, ``n_bytes`` and compression ratios.

    ``kind`` is copied from the column named by that argument. Words are split on ASCII whitespace. ``word_chars``
    counts their code points, ``n_symbols`` the occurrences of ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in 5-grams that occur more than once. ``ratio`` is the
    compressed size of the whole text divided by its uncompressed size, or 1 for empty text. ``chunk_ratios`` holds the
    same ratio for each chunk of ``chunk_bytes``.
    """
    kind_col = (F.col(kind) if kind else F.lit(None)).cast("string").alias("kind")
    texts_df = documents.select(document_id(), text_hash(), kind_col, valid_utf8_text())
    return texts_df.mapInArrow(
        partial(_compute_batch_metrics, chunk_bytes), _METRICS_SCHEMA
    )


def _compute_batch_metrics(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)
    for batch in slice_batches(batches):
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "text_hash", "kind")
        }
        yield pa.record_batch(
            passthrough_columns
            | _compute_counts(batch["text"])
            | _compute_compression_metrics(batch["text"], compressor, chunk_bytes)
        )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flat_bytes(texts)
    words, word_rows = _drop_blank_parts(pc.ascii_split_whitespace(texts))
    lines, line_rows = _drop_blank_parts(pc.split_pattern(texts, "\n"))
    word_offsets = np.searchsorted(word_rows, np.arange(len(texts) + 1))
    unique_line_indices = np.unique(
        line_rows * len(lines) + factorize(lines), return_index=True
    )[1]
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": np.bincount(
            np.delete(line_rows, unique_line_indices), minlength=len(texts)
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_ngram(factorize(words), word_rows), word_offsets
        ),
    }


def _drop_blank_parts(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-blank parts and the row index of each."""
    values = parts.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(values)).to_numpy() > 0
    return (
        values.filter(is_non_blank),
        pc.list_parent_indices(parts).to_numpy()[is_non_blank],
    )


def _in_repeated_ngram(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text.

    N-gram ids are factorized one word at a time, so there are no collisions.
    """
    starts = np.flatnonzero(
        row_indices[REPEAT_NGRAM_SIZE - 1 :] == row_indices[: 1 - REPEAT_NGRAM_SIZE]
    )
    ngram_ids = row_indices[starts]
    for offset in range(REPEAT_NGRAM_SIZE):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return is_repeated


def _compute_compression_metrics(
    texts: pa.Array, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> dict:
    data, offsets = flat_bytes(texts)
    buffer = memoryview(data)
    frame_overhead = len(compressor.compress(b""))

    def compute_ratios(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        compressed_sizes = [
            len(compressor.compress(buffer[start : start + size]))
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        return np.divide(
            np.array(compressed_sizes) - frame_overhead,
            sizes,
            out=np.ones(len(sizes)),
            where=sizes > 0,
        )

    sizes = np.diff(offsets)
    text_ratios = compute_ratios(offsets[:-1], sizes)
    chunk_counts = -(-sizes // chunk_bytes)
    row_indices, chunk_indices = expand_counts(chunk_counts)
    starts = offsets[row_indices] + chunk_indices * chunk_bytes
    chunk_ratios = text_ratios[row_indices]
    is_multi_chunk = chunk_counts[row_indices] > 1
    chunk_ratios[is_multi_chunk] = compute_ratios(
        starts[is_multi_chunk],
        np.minimum(offsets[row_indices + 1] - starts, chunk_bytes)[is_multi_chunk],
    )
    chunk_ratios_by_text = pa.ListArray.from_arrays(
        sizes_to_offsets(chunk_counts), chunk_ratios
    )
    return {
        "n_bytes": sizes,
        "ratio": text_ratios,
        "chunk_ratios": chunk_ratios_by_text,
    }
