import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    read_input_rows,
    documents_from_bytes,
)
from tests.llm.test_packing import encode_rows, decode_token_ids
from tiltyard.llm import queries, token_store
from tiltyard.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from tiltyard.llm.token_store import read_tokens, write_tokens
from tiltyard.sinks.filesystem import publish

DOCUMENTS = {4: [1, 2, 3], None: [65_535], -9: list(range(500, 900))}


@pytest.fixture
def shard():
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, np.dtype("<u2"), level=3)
    for doc_id, ids in DOCUMENTS.items():
        writer.append(doc_id, np.array(ids))
    writer.close()
    return bytearray(stream.getvalue())


def test_shard_is_readable_by_standard_zstandard_reader(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(shard), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(DOCUMENTS.values(), [])


def test_corruption_is_detected_and_isolated_to_one_frame(shard):
    # Flip one bit in the first document's token IDs to corrupt its frame.
    shard[shard.index(b"\x02\x00\x03\x00")] ^= 1
    reader = ShardReader(pa.BufferReader(shard))
    assert reader.doc_ids.to_pylist() == list(DOCUMENTS)
    assert reader.read(2).tolist() == DOCUMENTS[-9]
    with pytest.raises(CorruptShardError, match="checksum"):
        reader.read(0)


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(5, None)])
def test_rejects_truncated_shard(shard, kept):
    with pytest.raises(CorruptShardError, match="seek table"):
        ShardReader(pa.BufferReader(shard[kept]))


def test_round_trip_across_multiple_shards(spark, word_tokenizer, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "a störe")
    write_tokens(
        documents(spark, edge_case_rows()),
        path,
        word_tokenizer,
        end_id=1,
        shard_tokens=100,
    )
    rows = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)

    assert to_multiset(
        (row.doc_id, decode_token_ids(row.ids)) for row in rows
    ) == to_multiset(encode_rows(edge_case_rows(), word_tokenizer, 1))
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row.doc_id for row in rows[3:]
    )
    assert len(list((tmp_path / "a störe" / "shards").glob("*.zst"))) > 4

    doc_ids_df = spark.createDataFrame(
        [(70,), (70,), (4,), (999,), (None,)], "doc_id long"
    )
    assert to_multiset(read_tokens(spark, path, doc_ids_df).collect()) == to_multiset(
        row for row in rows if row.doc_id in (4, 70)
    )


def test_ignores_shards_from_failed_task_attempt(
    spark, word_tokenizer, tmp_path, monkeypatch
):
    original_write_shards = token_store._write_shards

    def write_and_fail_once(*args):
        yield from original_write_shards(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(token_store, "_write_shards", write_and_fail_once)
    rows = [(1, "first text"), (2, "second text")]
    write_tokens(documents(spark, rows), str(tmp_path), word_tokenizer, end_id=1)

    assert len(list((tmp_path / "shards").glob("*.zst"))) == 2
    stored_rows = read_tokens(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, decode_token_ids(row.ids)) for row in stored_rows
    ) == to_multiset(encode_rows(rows, word_tokenizer, 1))


@pytest.mark.parametrize("stopped_at, shards", [("index", 2), ("manifest", 1)])
def test_rerun_completes_interrupted_write(
    spark, word_tokenizer, tmp_path, monkeypatch, stopped_at, shards
):
    def publish_or_interrupt(session, path, write):
        def write_and_interrupt(staging_path):
            write(staging_path)
            raise InterruptedError

        publish(
            session, path, write_and_interrupt if path.endswith(stopped_at) else write
        )

    rows = [(1, "first text"), (2, "second text")]
    write_args = (documents(spark, rows), str(tmp_path), word_tokenizer, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_store, "publish", publish_or_interrupt)
        write_tokens(*write_args)
    write_tokens(*write_args)

    assert len(list((tmp_path / "shards").glob("*.zst"))) == shards
    stored_rows = read_tokens(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, decode_token_ids(row.ids)) for row in stored_rows
    ) == to_multiset(encode_rows(rows, word_tokenizer, 1))
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)


def test_invalid_utf8_becomes_replacement_character(spark, word_tokenizer, tmp_path):
    # The text is intentionally invalid UTF-8.
    write_tokens(
        documents_from_bytes(spark, [(1, b"caf\xe9 au lait")]),
        str(tmp_path),
        word_tokenizer,
        end_id=1,
    )
    [row] = read_tokens(spark, str(tmp_path)).collect()
    assert [(1, decode_token_ids(row.ids))] == encode_rows(
        [(1, "caf\ufffd au lait")], word_tokenizer, 1
    )


def test_query_reports_stored_offsets_lengths_and_checksums(
    spark, small_tables, word_tokenizer
):
    encoded_rows = sorted(
        encode_rows(
            read_input_rows(small_tables, "documents", "doc_id", "text"),
            word_tokenizer,
            1,
        )
    )
    starts = accumulate((len(ids) for _, ids in encoded_rows), initial=0)
    result_df = queries.stored_tokens(spark, small_tables)
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(encoded_rows, starts)
    )


def test_empty_input_creates_empty_store(spark, word_tokenizer, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), word_tokenizer, end_id=1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
