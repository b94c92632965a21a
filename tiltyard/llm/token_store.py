"""Token ids stored as compressed shards with random access to individual documents.

    shards/*.zst   written directly by tasks, with unique file names for each task attempt
    index/         one Parquet row per document: its shard and frame
    manifest/      one Parquet row per shard: its global token offset

Spark only commits index rows from successful attempts, so readers never see shards orphaned by a lost executor.
The index and manifest are each published atomically, manifest last. The store can live on any file system
supported by both Spark and ``pyarrow.fs``.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.llm.arrays import (
    split_by_size,
    to_binary_array,
    sizes_to_offsets,
    release_memory,
    slice_batches,
)
from tiltyard.llm.corpus import document_id
from tiltyard.llm.ordering import sort_by_doc_id, partition_offset
from tiltyard.llm.seekable import ShardReader, ShardWriter
from tiltyard.llm.tokenizer import SharedTokenizer
from tiltyard.operators.skew import repartition_for_explode
from tiltyard.sinks.filesystem import exists, make_folder, publish, qualify_path

SHARD_TOKENS = 1 << 26
SHARD_DOCUMENTS = 1 << 18
_LEVEL = 3
_IDS_PER_BATCH = 1 << 20
_INDEX = (
    "doc_id long, partition int, shard string, frame int, position long, n_tokens long"
)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents into a new store, sorted by ``doc_id`` (nulls first), appending ``end_id`` to each.

    Null or empty text is stored as just ``end_id``, and duplicate rows are preserved. A shard is closed once it
    reaches ``shard_tokens`` tokens, but documents are never split across shards. Invalid UTF-8 is encoded as U+FFFD.
    Extra columns are ignored, and empty input produces an empty store.

    Rerunning an interrupted call completes the store, skipping tokenization if the index was already published.
    Raises ``FileExistsError`` if ``path`` already contains a complete store.
    """
    spark = documents.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    make_folder(spark, f"{path}/shards")
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    write_partition = partial(
        _write_shards,
        qualify_path(spark, f"{path}/shards"),
        tokenizer,
        end_id,
        shard_tokens,
    )
    publish(
        spark,
        f"{path}/index",
        sort_by_doc_id(documents).mapInArrow(write_partition, _INDEX).write.parquet,
    )

    index = spark.read.schema(_INDEX).parquet(f"{path}/index")
    manifest = index.groupBy("shard").agg(
        F.min(F.col("position") + partition_offset(index, "n_tokens")).alias("start"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_documents"),
    )
    publish(spark, f"{path}/manifest", manifest.write.parquet)


def read_tokens(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only the ``doc_id``s in ``wanted``.

    ``start`` is the document's global token offset, and ``ids`` are little-endian 32-bit integers. Only the requested
    frames are read, and each is verified. Null, duplicate and unknown ids in ``wanted`` add no rows.
    """
    shards = spark.read.parquet(f"{path}/manifest").select("shard", "start")
    if wanted is None:
        requests = shards.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        matched = (
            spark.read.schema(_INDEX)
            .parquet(f"{path}/index")
            .join(wanted.select(document_id()), "doc_id", "semi")
        )
        requests = shards.join(
            matched.groupBy("shard").agg(F.collect_list("frame").alias("frames")),
            "shard",
        )
    read_partition = partial(_read_shards, qualify_path(spark, f"{path}/shards"))
    return repartition_for_explode(requests, "shard").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    uri: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    position = 0
    writer = None
    for batch in slice_batches(batches, 2 << 20):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        shards, frames = [], []
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            if writer is None:
                shard_name = (
                    f"{partition_id:07d}-{position + start:012d}-{uuid4().hex}.zst"
                )
                stream = filesystem.open_output_stream(
                    f"{shard_dir}/{shard_name}", compression=None, buffer_size=1 << 20
                )
                writer = ShardWriter(stream, tokenizer.id_type(end_id), _LEVEL)
                rollover_position = position + start + shard_tokens
            shards.append(shard_name)
            frames.append(len(writer))
            writer.append(doc_id, ids[start:end])
            if position + end >= rollover_position or len(writer) == SHARD_DOCUMENTS:
                writer.close()
                writer = None
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "partition": np.full(len(batch), partition_id, np.int32),
                "shard": shards,
                "frame": np.array(frames, np.int32),
                "position": position + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
        )
        position += len(ids)
    if writer is not None:
        writer.close()
    release_memory()


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = FileSystem.from_uri(uri)
    for batch in batches:
        for shard, start, frames in zip(
            batch["shard"].to_pylist(), batch["start"].to_pylist(), batch["frames"]
        ):
            with filesystem.open_input_file(f"{shard_dir}/{shard}") as file:
                reader = ShardReader(file)
                frames_to_read = (
                    np.sort(frames.values.to_numpy())
                    if frames.is_valid
                    else np.arange(len(reader.doc_ids))
                )
                yield from _read_frames(reader, frames_to_read, start)


def _read_frames(
    reader: ShardReader, frames: np.ndarray, shard_start: int
) -> Iterator[pa.RecordBatch]:
    token_counts = np.diff(reader.starts)[frames]
    for chunk in split_by_size(token_counts, _IDS_PER_BATCH):
        ids = np.concatenate(
            [reader.read(frame) for frame in frames[chunk].tolist()], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(frames[chunk]),
                "start": shard_start + reader.starts[frames[chunk]],
                "n_tokens": token_counts[chunk],
                "ids": to_binary_array(ids, 4 * sizes_to_offsets(token_counts[chunk])),
            }
        )
