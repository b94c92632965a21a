import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import to_multiset, documents, edge_case_rows, random_text
from tiltyard.llm.merkle import compare_texts, compute_fingerprints, locate_edits

PARAGRAPHS = [random_text(seed, 10) for seed in range(60)]


def reference_sentences(paragraph):
    is_terminator = [character in ".!?。" for character in paragraph]
    starts = [
        pos
        for pos in range(len(paragraph))
        if pos == 0 or (is_terminator[pos - 1] and not is_terminator[pos])
    ]
    return [paragraph[start:end] for start, end in zip(starts, [*starts[1:], None])]


def reference_chunks(sentence):
    if len(sentence) <= 256:
        return [sentence]
    data = sentence.encode()
    char_offsets = [pos for pos in range(1, len(data)) if data[pos] >> 6 != 2]
    candidates = [
        pos
        for pos in char_offsets
        if xxh64_intdigest(data[pos : pos + 8], 42) % 64 == 0
    ]
    boundaries = [
        0,
        *(pos for previous, pos in pairwise([0, *candidates]) if pos - previous >= 16),
        len(data),
    ]
    parts = [data[start:end].decode() for start, end in pairwise(boundaries)]
    return [part[pos : pos + 256] for part in parts for pos in range(0, len(part), 256)]


def reference_tree(text):
    """Return the Merkle root hash and each node's weight, summed over its occurrences."""

    def sha256(content):
        return hashlib.sha256(content.encode()).hexdigest()

    weights, sections = Counter(), [""]
    for paragraph in (text or "").split("\n"):
        leaf_hash = sha256("P" + paragraph)
        weights[leaf_hash] += 1
        for chunk in (
            chunk
            for sentence in reference_sentences(paragraph)
            for chunk in reference_chunks(sentence)
        ):
            weights["chunk", chunk] += len(chunk)
        sections[-1] += leaf_hash
        if not paragraph or leaf_hash[0] in "01":
            sections.append("")
    section_hashes = [sha256("S" + section) for section in sections if section]
    root_hash = sha256("R" + "".join(section_hashes))
    return root_hash, weights + Counter([*section_hashes, root_hash])


def reference_similarity(text_a, text_b):
    weights_a = reference_tree(text_a)[1]
    weights_b = reference_tree(text_b)[1]
    return 2 * (weights_a & weights_b).total() / (weights_a.total() + weights_b.total())


def test_root_hashes_match_reference_without_python_udfs(spark):
    rows = [*edge_case_rows(), (99, "\n".join(map(str, range(100_000)))), (98, "\n\n")]
    fingerprints_df = compute_fingerprints(documents(spark, rows))
    assert to_multiset(
        fingerprints_df.select("doc_id", "root").collect()
    ) == to_multiset((doc_id, reference_tree(text)[0]) for doc_id, text in rows)
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_reflects_shared_nodes(spark):
    text = "\n".join(PARAGRAPHS)
    variants = [
        text,
        "\n".join(PARAGRAPHS[:45]),
        "\n".join(reversed(PARAGRAPHS)),
        "unrelated",
        None,
    ]
    pairs = [(text, variant, "extra", "extra", "extra") for variant in variants] + [
        (None, "", None, None, None)
    ]
    df = spark.createDataFrame(
        pairs, "text string, other string, row string, trees string, fingerprint string"
    )
    compared_df = compare_texts(df, ["other"])
    rows = compared_df.collect()

    assert compared_df.columns == [
        "text",
        "other",
        "row",
        "trees",
        "fingerprint",
        "other_fingerprint",
        "near_other",
    ]
    assert [row.near_other for row in rows] == pytest.approx(
        [reference_similarity(*pair[:2]) for pair in pairs]
    )
    assert [row.near_other for row in rows] == pytest.approx(
        [1, 0.86, 0.99, 0, 0, 1], abs=0.02
    )
    assert [row.near_other == 1 for row in rows] == [
        row.fingerprint == row.other_fingerprint for row in rows
    ]


def compute_similarities(spark, pairs):
    compared_df = compare_texts(
        spark.createDataFrame(pairs, "text string, other string"), ["other"]
    )
    return [similarity for (similarity,) in compared_df.select("near_other").collect()]


def test_long_unpunctuated_texts_remain_similar_after_edits(spark):
    ideographs = "".join(random.Random(1).choices("日本語中文字符🙂é", k=20_000))
    texts = [random_text("words", 5_000), ideographs, "Echo " * 6_600, "x" * 30_000]
    suffix_edits = [
        (text, text[: 3 * len(text) // 4] + random_text("end", 9_000)[: len(text) // 4])
        for text in texts
    ]
    insertions = [(text, f"{text[:1_000]}new{text[1_000:]}") for text in texts]
    similarities = compute_similarities(spark, suffix_edits + insertions)
    assert similarities == pytest.approx(
        [reference_similarity(*pair) for pair in suffix_edits + insertions]
    )
    assert similarities == pytest.approx([0.75] * 4 + [1] * 4, abs=0.03)


def test_very_long_sentence_is_weighted_by_full_length(spark):
    common_prefix = "ab " * 2_000_000 + "."
    assert compute_similarities(
        spark, [(common_prefix + "c" * 750_000, common_prefix + "d" * 750_000)]
    ) == pytest.approx([8 / 9], abs=1e-4)


def test_locates_paragraph_edits(spark):
    edited_paragraphs = [
        *PARAGRAPHS[:5],
        "inserted",
        *PARAGRAPHS[5:40],
        "changed",
        *PARAGRAPHS[41:],
    ]
    old_rows = [
        (1, "\n".join(PARAGRAPHS)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (None, "a\nb"),
        (5, "x\ny"),
    ]
    new_rows = [
        (1, "\n".join(edited_paragraphs)),
        (2, "same"),
        (4, None),
        (None, "a\ncc"),
        (5, "y\nx"),
    ]
    edits_df = locate_edits(
        compute_fingerprints(documents(spark, old_rows)),
        compute_fingerprints(documents(spark, new_rows)),
    )
    assert to_multiset(edits_df.drop("section").collect()) == to_multiset(
        [
            (1, "added", 5, 8),
            (1, "added", 41, 7),
            (1, "removed", 40, len(PARAGRAPHS[40])),
            (3, "removed", 0, 4),
            (4, "added", 0, 0),
            (None, "removed", 1, 1),
            (None, "added", 1, 2),
        ]
    )


def test_sentence_edit_within_a_line_is_located_and_other_sentences_match(spark):
    sentences = [
        f" piece {index:02} of a long line{('?!', '😀。')[index % 2]}"
        for index in range(40)
    ]
    old_text = "".join(sentences)
    new_text = "".join([*sentences[:7], " changed.", *sentences[8:]])
    [comparison] = compare_texts(
        spark.createDataFrame([(old_text, new_text)], "text string, new string"),
        ["new"],
    ).collect()
    assert comparison.near_new == pytest.approx(2 * 39 * 26 / (79 * 26 + 9 + 2 * 3))

    edits_df = locate_edits(
        *(
            compute_fingerprints(documents(spark, [(1, text)]))
            for text in (old_text, new_text)
        ),
        by_sentence=True,
    )
    assert edits_df.columns == [
        "doc_id",
        "change",
        "section",
        "paragraph",
        "sentence",
        "n_chars",
    ]
    assert to_multiset(edits_df.collect()) == to_multiset(
        [(1, "removed", 0, 0, 7, 26), (1, "added", 0, 0, 7, 9)]
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_fingerprints(documents(spark, [])).collect() == []
