"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences.

The first pass tokenizes each input partition in place and materializes every document's token ids with its offset in
that partition. Per-partition totals then give global offsets, and the second pass splits each document at sequence
boundaries. Neither text nor token ids are shuffled.

Spark commits one task attempt per partition, and the totals are computed from the committed output. The offsets
therefore stay contiguous even if a retried task reads its rows in a different order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import (
    to_binary_array,
    flat_bytes,
    sizes_to_offsets,
    release_memory,
    slice_batches,
    expand_counts,
)
from tiltyard.llm.corpus import document_id, text_or_empty
from tiltyard.llm.ordering import partition_offset
from tiltyard.llm.tokenizer import SharedTokenizer
from tiltyard.sinks.scratch import materialize

SEQUENCE_LENGTH = 4096
_ENCODED = "partition int, doc_id long, position long, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. All sequences except the last are full.

    A piece holds ``length`` tokens beginning at ``start`` in a document of ``doc_tokens`` tokens, and is placed at
    ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian 32-bit integers.

    Documents are packed in input order, partition by partition; sort or shuffle the input first to control the order.
    Each document ends with ``end_id``. Null or empty text yields only that id, long text spans as many sequences as
    needed, and duplicate rows are packed once per occurrence. Invalid UTF-8 bytes are encoded as U+FFFD. Other columns
    are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)
    texts_df = documents.select(document_id(), text_or_empty())
    encoded_df = materialize(
        texts_df.mapInArrow(partial(_encode_batches, tokenizer, end_id), _ENCODED)
    )
    positioned_df = encoded_df.withColumn(
        "position", F.col("position") + partition_offset(encoded_df, "doc_tokens")
    )
    return positioned_df.mapInArrow(
        partial(_split_at_sequence_boundaries, tokenizer.id_type(end_id), length),
        _PIECES,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    A short sequence is padded to ``length`` unless its length is already a power of two, which hardware accepts as is.
    ``boundaries`` lists the pieces in order, for building attention masks between documents.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_batches(
    tokenizer: SharedTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_type, position = tokenizer.id_type(end_id), 0
    for batch in slice_batches(batches, 2 << 20):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "partition": np.full(
                    len(batch), TaskContext.get().partitionId(), np.int32
                ),
                "doc_id": batch["doc_id"],
                "position": position + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype(id_type), offsets * id_type.itemsize),
            }
        )
        position += len(ids)
    release_memory()


def _split_at_sequence_boundaries(
    id_type: np.dtype, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="ids"):
        doc_starts = batch["position"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        row_indices, piece_indices = expand_counts(
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        doc_starts = doc_starts[row_indices]
        doc_lengths = doc_lengths[row_indices]
        sequence_ids = doc_starts // length + piece_indices
        piece_starts = np.maximum(doc_starts, sequence_ids * length)
        piece_ends = np.minimum(doc_starts + doc_lengths, (sequence_ids + 1) * length)
        ids = flat_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": piece_starts - doc_starts,
                "length": piece_ends - piece_starts,
                "doc_tokens": doc_lengths,
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "ids": to_binary_array(
                    ids, 4 * sizes_to_offsets(piece_ends - piece_starts)
                ),
            }
        )
