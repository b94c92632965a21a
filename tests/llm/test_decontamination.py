import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    documents_from_bytes,
    write_table,
)
from tiltyard.llm import queries
from tiltyard.llm.decontamination import drop_contaminated, find_overlaps
from tiltyard.llm.spaced_seeds import OverlapRule
from tiltyard.llm.words import WordHasher

BENCHMARK_ITEM = random_text("item", 30)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_overlaps(rows, items):
    """Map each (document, item) pair to the document word positions matched in a qualifying window of any alignment."""
    inverted_index = defaultdict(list)
    item_lengths = {}
    overlaps = defaultdict(set)
    for item_id, item in items:
        item_lengths[item_id] = len(split_words(item))
        for item_pos, word in enumerate(split_words(item)):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in rows:
        alignments = defaultdict(list)
        for doc_pos, word in enumerate(split_words(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                alignments[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), matched_positions in alignments.items():
            for start in matched_positions:
                window = [
                    doc_pos
                    for doc_pos in matched_positions
                    if start <= doc_pos < start + 13
                ]
                if len(window) >= min(10, item_lengths[item_id]):
                    overlaps[doc_id, item_id].update(window)
    return overlaps


def reference_report(rows, overlaps):
    for doc_id, text in rows:
        doc_overlaps = {
            item_id: matched
            for (overlap_doc_id, item_id), matched in overlaps.items()
            if overlap_doc_id == doc_id
        }
        yield doc_id, len(split_words(text)), sorted(
            set().union(*doc_overlaps.values())
        ), min(doc_overlaps, default=None)


def replace_random_words(rng, text, probability):
    return " ".join(
        "other" if rng.random() < probability else word for word in text.split()
    )


def assert_matches_reference(spark, rows, items, **options):
    result = find_overlaps(
        documents(spark, rows), make_benchmark_df(spark, items), **options
    )
    expected = reference_overlaps(rows, items)
    assert len(expected) > 20
    assert sorted(map(tuple, result.documents.drop("text_hash").collect())) == list(
        reference_report(rows, expected)
    )
    assert (
        set(
            result.links.join(result.members, "passage")
            .select("doc_id", "item_id")
            .collect()
        )
        == expected.keys()
    )


def test_word_hashes_match_only_for_equal_normalized_words():
    words = WordHasher()(
        pa.array(
            ["École, extraordinarily-LONG 日本", "", "école extraordinarilz long 本"]
        )
    )
    first_hashes = words.hashes[:5].tolist()
    second_hashes = words.hashes[5:].tolist()
    assert words.offsets.tolist() == [0, 5, 5, 9]
    assert [
        first_hashes.index(value) if value in first_hashes else None
        for value in second_hashes
    ] == [0, None, 2, 4]


@pytest.mark.parametrize(
    "options", [{}, {"crowd": 0}, {"crowd": 1, "filter_bytes": 16}]
)
def test_spaced_seeds_match_brute_force_alignment(spark, options):
    rng = random.Random(7)
    items, rows = (
        [
            (row_id, " ".join(rng.choices("abc", k=size)))
            for row_id, size in enumerate(sizes)
        ]
        for sizes in ([0, *range(5, 24), 150], range(0, 160, 2))
    )
    assert_matches_reference(spark, rows, items, **options)


def test_finds_all_links_for_templated_items_with_substitutions(spark):
    rng = random.Random(8)
    frequent_words = random_text("frequent", 4).split()
    items = [
        (
            item_id,
            " ".join(
                [
                    random_text("lead", 70),
                    *rng.choices(frequent_words, k=3),
                    random_text(item_id, 4),
                    random_text("tail", 11),
                ]
            ),
        )
        for item_id in range(60)
    ]
    excerpts = [rng.choice(items)[1].split()[rng.randrange(80) :] for _ in range(80)]
    assert_matches_reference(
        spark,
        [
            (doc_id, replace_random_words(rng, " ".join(words), 0.2))
            for doc_id, words in enumerate(excerpts)
        ],
        items,
    )


def test_shared_instruction_is_verified_once_not_per_item(spark):
    items = [
        (item_id, f"{random_text('instruction', 16)} {random_text(item_id, 12)}")
        for item_id in range(4_000)
    ]
    rows = [
        (item_id, f"{random_text(-item_id - 1, 5)} {text}")
        for item_id, text in items[:1_000]
    ]
    corpus_df = documents(spark, [*rows, (-1, "echo " * 4_000)])
    result = find_overlaps(
        corpus_df, make_benchmark_df(spark, [*items, (-1, "echo " * 90)])
    )
    matched_df = result.documents.selectExpr("size(matched)", "first_item_id")
    assert to_multiset(matched_df.collect()) == {(28, 0): 1_000, (4_000, -1): 1}
    assert result.links.count() < 50 * len(rows)
    assert (
        result.links.filter("doc_id = 7")
        .join(result.members, "passage")
        .select("item_id")
        .distinct()
        .count()
        == 4_000
    )


def test_corpus_is_scanned_once_regardless_of_benchmark_size(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus_df = spark.createDataFrame(
        [(doc_id, random_text(doc_id, 20)) for doc_id in range(10)],
        "doc_id long, text string",
    )
    benchmark_df = make_benchmark_df(
        spark, [(item_id, random_text(item_id, 20)) for item_id in range(5, 300)]
    )
    result = find_overlaps(
        corpus_df.mapInArrow(count_rows, corpus_df.schema),
        benchmark_df,
        filter_bytes=64,
    )
    assert (result.documents.filter("size(matched) = 20").count(), rows_read.value) == (
        5,
        10,
    )


def test_drops_contaminated_rows_and_keeps_edge_cases(spark):
    words = BENCHMARK_ITEM.split()
    short_item = random_text("short", 7)
    contaminated_rows = [
        (70, f"{random_text('before', 20_000)} {BENCHMARK_ITEM}"),
        (101, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
        (
            102,
            " ".join(
                "other" if pos % 4 == 3 else word for pos, word in enumerate(words)
            ),
        ),
        *[(None, f"so {short_item} then")] * 2,
        (103, "Yes!"),
    ]
    clean_rows = [
        *edge_case_rows(),
        (200, " ".join(words[:9])),
        (201, " ".join(words[9:18])),
        (202, " ".join(reversed(words))),
    ]
    corpus_df = documents(spark, [*contaminated_rows, *clean_rows, (203, "yes indeed")])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "yes"),
        ],
    )

    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        [*clean_rows, (203, "yes indeed")]
    )
    assert to_multiset(
        drop_contaminated(corpus_df, benchmark_df, min_words=1)
        .select("doc_id", "text")
        .collect()
    ) == to_multiset(clean_rows)


def test_handles_duplicate_rows_and_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    rows = [(None, BENCHMARK_ITEM.encode().replace(b" ", b"\xff"))] * 2
    result = find_overlaps(
        documents_from_bytes(spark, rows),
        documents_from_bytes(spark, rows).toDF("item_id", "text"),
    )
    assert (
        result.documents.drop("text_hash").collect()
        == [(None, 30, list(range(30)), None)] * 2
    )
    assert result.links.drop("passage").collect() == [(None, 1)]


def test_query_matches_brute_force_on_texts_with_substitutions(
    spark, small_tables, tmp_path
):
    rng = random.Random(9)
    items = read_input_rows(small_tables, "benchmark", "item_id", "text")
    rows = read_input_rows(small_tables, "documents", "doc_id", "text")
    rows += [
        (
            -1 - item_id,
            f"{random_text(item_id, 9)} {replace_random_words(rng, text, 0.25)}",
        )
        for item_id, text in items
    ]
    write_table(documents(spark, rows), tmp_path, "documents")
    write_table(make_benchmark_df(spark, items), tmp_path, "benchmark")
    assert to_multiset(
        queries.contamination(spark, str(tmp_path)).collect()
    ) == to_multiset(
        (doc_id, bool(matched), n_words, len(matched), first_item_id)
        for doc_id, n_words, matched, first_item_id in reference_report(
            rows, reference_overlaps(rows, items)
        )
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_overlaps(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).documents.collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111",))
