import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    read_input_rows,
    documents_from_bytes,
)
from tiltyard.llm import packing, queries
from tiltyard.llm.packing import assemble_sequences, pack_documents
from tiltyard.llm.tokenizer import SharedTokenizer
from tiltyard.sinks.scratch import materialize


def encode_rows(rows, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


def decode_token_ids(blob):
    return tuple(np.frombuffer(blob, "<u4").tolist())


@pytest.fixture
def unfamiliar_tokenizer(byte_tokenizer, tmp_path):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    return str(tmp_path / "other.json")


@pytest.mark.parametrize(
    "fixture", ["byte_tokenizer", "word_tokenizer", "unfamiliar_tokenizer"]
)
def test_per_word_encoding_matches_full_text_encoding(spark, request, fixture):
    path = request.getfixturevalue(fixture)
    shared_tokenizer = SharedTokenizer(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)
    text_strategy = (
        st.text("'stA .,\n  ́é1") | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = shared_tokenizer.encode(pa.array(texts), 7)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_pieces_are_contiguous_and_reconstruct_every_document(
    spark, word_tokenizer, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = pack_documents(
        documents(spark, edge_case_rows()).orderBy("doc_id"),
        word_tokenizer,
        end_id=70_000,
        length=64,
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    position, reconstructed = 0, []
    for piece in pieces:
        assert divmod(position, 64) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 64 - piece.offset
        if piece.start == 0:
            reconstructed.append([piece.doc_id, (), piece.doc_tokens])
        assert piece.start == len(reconstructed[-1][1])
        reconstructed[-1][1] += decode_token_ids(piece.ids)
        position += piece.length
    assert to_multiset(reconstructed) == to_multiset(
        (doc_id, ids, len(ids))
        for doc_id, ids in encode_rows(edge_case_rows(), word_tokenizer, 70_000)
    )
    doc_order = [doc_id for doc_id, _ in groupby(row[0] for row in reconstructed)]
    assert doc_order == [None, *sorted(doc_order[1:])]

    sequences = sorted(assemble_sequences(packed_df, length=64, pad_id=9).collect())
    token_stream = sum((ids for _, ids, _ in reconstructed), ())
    assert decode_token_ids(b"".join(row.ids for row in sequences)) == token_stream + (
        9,
    ) * (-len(token_stream) % 64)
    assert [tuple(boundary) for row in sequences for boundary in row.boundaries] == [
        (piece.offset, piece.length, piece.doc_id, piece.start) for piece in pieces
    ]


def test_packed_pieces_query_matches_sequential_packing(
    spark, small_tables, word_tokenizer
):
    position, expected = 0, []
    for doc_id, ids in sorted(
        encode_rows(
            read_input_rows(small_tables, "documents", "doc_id", "text"),
            word_tokenizer,
            2,
        )
    ):
        start = 0
        while piece := ids[start : start + 4096 - position % 4096]:
            checksum = zlib.crc32(np.array(piece, "<u4").tobytes())
            expected.append(
                (doc_id, start, len(piece), checksum, len(ids), *divmod(position, 4096))
            )
            start = start + len(piece)
            position = position + len(piece)
    result_df = queries.packed_pieces(spark, small_tables)
    assert result_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_packed_sequences_query_contains_full_token_stream(
    spark, small_tables, word_tokenizer
):
    rows = read_input_rows(small_tables, "documents", "doc_id", "text")
    token_stream = tuple(
        token_id for _, ids in encode_rows(rows, word_tokenizer, 2) for token_id in ids
    )
    sequences = sorted(queries.packed_sequences(spark, small_tables).collect())
    assert decode_token_ids(b"".join(row.ids for row in sequences)) == token_stream + (
        0,
    ) * (-len(token_stream) % 4096)


@pytest.mark.parametrize(
    "count, sizes", [(12, [8, 4]), (11, [8, 8]), (9, [8, 1]), (16, [8, 8])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_tokenizer, count, sizes
):
    pieces_df = pack_documents(
        documents(spark, [(doc_id, "") for doc_id in range(count)]),
        word_tokenizer,
        end_id=2,
        length=8,
    )
    sequences = [
        decode_token_ids(row.ids)
        for row in sorted(assemble_sequences(pieces_df, length=8).collect())
    ]
    assert list(map(len, sequences)) == sizes
    assert sum(sequences, ()) == (2,) * count + (0,) * (sum(sizes) - count)


def test_neither_packing_pass_shuffles(spark, small_tables, monkeypatch):
    plans = []
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans.append(get_executed_plan(queries.packed_pieces(spark, small_tables)))
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_packing_tolerates_reordered_rows_on_task_retry(spark, word_tokenizer):
    def fail_once_and_reverse(batches):
        batch = pa.concat_batches(list(batches))
        if TaskContext.get().attemptNumber() == 0:
            yield batch
            raise OSError("the executor is lost")
        yield batch[::-1]

    rows = [(doc_id, "word " * doc_id) for doc_id in range(30)]
    input_df = documents(spark, rows).select("doc_id", "text")
    pieces = pack_documents(
        input_df.mapInArrow(fail_once_and_reverse, input_df.schema),
        word_tokenizer,
        2,
        length=16,
    ).collect()
    positions = [
        16 * piece.sequence_id + piece.offset + i
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == list(
        range(sum(len(ids) for _, ids in encode_rows(rows, word_tokenizer, 2)))
    )


def test_invalid_utf8_becomes_replacement_character(spark, word_tokenizer):
    # The text is intentionally invalid UTF-8.
    [piece] = pack_documents(
        documents_from_bytes(spark, [(1, b"caf\xe9 au lait")]), word_tokenizer, end_id=2
    ).collect()
    assert [(1, decode_token_ids(piece.ids))] == encode_rows(
        [(1, "caf\ufffd au lait")], word_tokenizer, 2
    )


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), word_tokenizer, end_id=2)
        ).collect()
        == []
    )
