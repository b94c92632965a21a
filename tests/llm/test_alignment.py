import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    documents_from_bytes,
)
from tiltyard.llm import queries
from tiltyard.llm.alignment import align_tokens, count_links, with_link_support
from tiltyard.llm.arrays import BatchMemoizer
from tiltyard.llm.spelling import SpellingTokenizer

VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}
TEXT_FRAGMENTS = [
    *" \n\t\r.,'-=0\x01\xa0é日🙂",
    "   ",
    "the",
    "ing",
    "'s",
    "Q",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "�",
]


class ReferenceAligner:
    """Reference implementation that runs both tokenizers on the full text and groups tokens at shared byte offsets."""

    def __init__(self, files):
        self.files = files
        self.a = Tokenizer.from_file(files[0])
        self.b = SentencePieceProcessor(model_file=files[1])
        self.a.encode_special_tokens = True

    def ids(self, text):
        return self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )

    def spelled(self, ids_a, ids_b):
        yield [
            bytes(map(CHAR_TO_BYTE.get, self.a.id_to_token(token_id)))
            for token_id in ids_a
        ]
        pieces = zip(map(self.b.id_to_piece, ids_b), map(self.b.is_byte, ids_b))
        yield [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte
                else piece.replace("▁", " ").encode()
            )
            for piece, is_byte in pieces
        ]

    def groups(self, text):
        token_ids = self.ids(text or "")
        token_bytes = list(self.spelled(*token_ids))
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for side_groups, ids, side_offsets in zip(
            groups_by_side, token_ids, end_offsets
        ):
            for token_id, end in zip(ids, side_offsets):
                side_groups[-1].append(token_id)
                side_groups += [[]] * (end in shared_offsets)
        return list(zip(*groups_by_side))[:-1]

    def report(self, rows):
        groups_by_doc = [(doc_id, self.groups(text)) for doc_id, text in rows]
        links_by_doc = [
            Counter(pair for group in groups for pair in product(*group))
            for _, groups in groups_by_doc
        ]
        doc_counts = Counter(pair for doc_links in links_by_doc for pair in doc_links)
        max_counts = defaultdict(int)
        for (a, _), count in doc_counts.items():
            max_counts[a] = max(max_counts[a], count)
        report = [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                doc_links.total(),
                ";".join(
                    "|".join(",".join(map(str, side_ids)) for side_ids in group)
                    for group in groups
                ),
                sum(
                    occurrences
                    for pair, occurrences in doc_links.items()
                    if doc_counts[pair] == max_counts[pair[0]]
                ),
                sum(
                    occurrences * doc_counts[pair]
                    for pair, occurrences in doc_links.items()
                ),
            )
            for (doc_id, groups), doc_links in zip(groups_by_doc, links_by_doc)
        ]
        return report, [
            (a, b, count, count == max_counts[a])
            for (a, b), count in doc_counts.items()
        ]


@pytest.fixture(scope="module")
def libraries(byte_tokenizer, piece_tokenizer):
    return ReferenceAligner((byte_tokenizer, piece_tokenizer))


@pytest.fixture(scope="module")
def by_parts(libraries):
    return [
        SpellingTokenizer.load(path, Path(path).read_bytes())
        for path in libraries.files
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(libraries, by_parts, texts):
    prefixed_texts = pa.array([f" {text}" for text in texts])
    encoded = [tokenizer.encode(prefixed_texts).to_pylist() for tokenizer in by_parts]
    assert list(zip(*encoded)) == list(map(libraries.ids, texts))


def test_memoizer_computes_each_key_once_until_cache_is_full():
    computed_keys = []

    def to_upper(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([key.upper() for key in keys.to_pylist()], pa.binary())

    memoizer = BatchMemoizer(to_upper, capacity=4)
    for keys in (b"a b a c", b"c a d e", b"e a b"):
        assert memoizer(pa.array(keys.split())).to_pylist() == keys.upper().split()
    assert computed_keys == b"a b c d e e".split()


@pytest.mark.parametrize("common", [1_000_000, 300])
def test_edge_cases_match_reference_regardless_of_broadcast_limit(
    spark, libraries, common
):
    rng = random.Random(11)
    rows = [
        (100 + size, "".join(rng.choices(TEXT_FRAGMENTS, k=size))) for size in range(60)
    ]
    rows += [
        *edge_case_rows(),
        (200, "a space mark ▁ is not spelled"),
        (201, "er" * 300),
        (202, "x" + "=" * 900),
    ]
    aligned_df = align_tokens(documents(spark, rows), *libraries.files)
    expected, _ = libraries.report(rows)
    assert (200, 0, 0, 0, 0, "", 0, 0) in expected
    assert to_multiset(with_link_support(aligned_df, common).collect()) == to_multiset(
        expected
    )


def test_pairs_are_counted_once_per_document_and_all_ties_are_marked_best(
    spark, libraries
):
    rows = [
        (1, "tokenization " * 3),
        (1, "tokenization " * 3),
        (None, "12345 tokenizers"),
        (4, random_text(4, 40)),
    ]
    _, expected = libraries.report(rows)
    assert max(Counter(a for a, _, _, is_best in expected if is_best).values()) > 1
    assert to_multiset(
        count_links(align_tokens(documents(spark, rows), *libraries.files)).collect()
    ) == to_multiset(expected)


def test_large_group_is_counted_without_materializing_links(spark, libraries):
    text = "er" * 200_000
    num_links = sum(len(a) * len(b) for a, b in libraries.groups(text))
    assert num_links > 10**9
    row = with_link_support(
        align_tokens(documents(spark, [(1, text)]), *libraries.files)
    ).first()
    assert (row.n_links, row.n_best, row.count_sum) == (num_links,) * 3


def test_handles_input_without_tokens(spark, libraries):
    # The first text is intentionally invalid UTF-8.
    for rows in ([(1, b"bro\xffken"), (2, None), (3, b"")], []):
        result_df = with_link_support(
            align_tokens(documents_from_bytes(spark, rows), *libraries.files)
        )
        assert to_multiset(result_df.collect()) == to_multiset(
            (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
        )


def test_query_matches_reference(spark, libraries, small_tables):
    expected, _ = libraries.report(
        read_input_rows(small_tables, "documents", "doc_id", "text")
    )
    result_df = queries.token_alignment(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert to_multiset(result_df.collect()) == to_multiset(
        (
            *counts,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *counts, groups, n_best, count_sum in expected
    )
