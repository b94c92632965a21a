import pytest

from tests.llm.samples import to_multiset, documents, read_input_rows
from tests.llm.test_merkle import reference_similarity, reference_tree
from tiltyard.llm.merkle import compare_texts
from tiltyard.llm.ordering import with_next_text, with_position


@pytest.mark.parametrize(
    "ids",
    [[], [5], [None, None, -(2**63) + 1, 3, 3, 3, 2**62 + 1, 2**62 + 2, 2**63 - 1]],
)
def test_with_next_text_adds_next_text_and_wraps_around(spark, ids):
    rows = [(doc_id, f"text {i}") for i, doc_id in enumerate(ids)]
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    assert to_multiset(with_next_text(documents(spark, rows)).collect()) == to_multiset(
        expected
    )


def test_similarity_to_next_document_matches_reference(spark, small_tables):
    rows = sorted(read_input_rows(small_tables, "documents", "doc_id", "text"))
    similarity_df = compare_texts(
        with_next_text(spark.read.parquet(f"{small_tables}/documents.parquet")),
        ["next"],
    )
    assert sorted(
        map(tuple, similarity_df.select("doc_id", "fingerprint", "near_next").collect())
    ) == [
        (
            doc_id,
            reference_tree(text)[0],
            pytest.approx(reference_similarity(text, next_text), abs=1e-12),
        )
        for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]


def test_positions_are_contiguous_across_partitions(spark):
    numbered_df = with_position(spark.range(0, 100, 1, 7).filter("id < 20 OR id >= 60"))
    assert sorted(map(tuple, numbered_df.collect())) == list(
        zip([*range(20), *range(60, 100)], range(60))
    )
