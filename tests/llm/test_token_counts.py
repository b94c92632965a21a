import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    read_input_rows,
    documents_from_bytes,
)
from tiltyard.llm import queries
from tiltyard.llm.token_counts import PreTokenizer, count_tokens

PRE_TOKENIZER = PreTokenizer([])


def expected_counts(rows, path):
    tokenizer = Tokenizer.from_file(path)
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("'strevmld  \n  é1.") | st.text(), min_size=1, max_size=4))
def test_pre_tokens_match_reference(texts):
    reference_pre_tokenizer = ByteLevel(add_prefix_space=False)
    expected = [
        [
            text[start:end].encode()
            for _, (start, end) in reference_pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert PRE_TOKENIZER(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("common", [0, 200, 1_000_000])
def test_counts_match_reference_regardless_of_join_split(spark, byte_tokenizer, common):
    counts_df = count_tokens(documents(spark, edge_case_rows()), byte_tokenizer, common)
    assert to_multiset(counts_df.collect()) == to_multiset(
        expected_counts(edge_case_rows(), byte_tokenizer)
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, byte_tokenizer, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts_df = count_tokens(
        documents(spark, [(None, "one and the same")] * 400), byte_tokenizer, common=0
    )
    partition_counts = (
        counts_df.groupBy(F.spark_partition_id().alias("task"), "n_tokens")
        .count()
        .collect()
    )
    assert {row.n_tokens for row in partition_counts} == {4}
    assert (
        sum(row["count"] for row in partition_counts) == 400
        and max(row["count"] for row in partition_counts) < 200
    )


def test_query_flags_documents_exceeding_context_length(
    spark, small_tables, byte_tokenizer
):
    result_df = queries.token_counts(spark, small_tables)
    expected = expected_counts(
        read_input_rows(small_tables, "documents", "doc_id", "text"), byte_tokenizer
    )
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (*row, row[2] > 1024) for row in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, byte_tokenizer, rows):
    counts_df = count_tokens(documents(spark, rows), byte_tokenizer)
    assert to_multiset(counts_df.collect()) == to_multiset(
        (doc_id, 0, 0) for doc_id, _ in rows
    )


def test_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer)


def test_invalid_utf8_counts_as_replacement_character(spark, byte_tokenizer):
    # The first text is intentionally invalid UTF-8.
    rows = [(1, b"caf\xe9 au lait"), (2, "caf� au lait".encode())]
    invalid_row, replaced_row = sorted(
        count_tokens(documents_from_bytes(spark, rows), byte_tokenizer).collect()
    )
    assert (
        invalid_row[1:]
        == replaced_row[1:]
        == (14, len(Tokenizer.from_file(byte_tokenizer).encode("caf� au lait")))
    )
