import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    documents_from_bytes,
)
from tiltyard.llm import queries
from tiltyard.llm.suffix_buckets import (
    partition_into_buckets,
    choose_range_count,
    read_buckets,
)
from tiltyard.llm.suffix_dedup import BUCKET_BYTES, remove_repeats
from tiltyard.llm.suffix_sort import sort_key_dtype, multikey_quicksort


def brute_force_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window_size, bucket_bytes, ranges=None):
    results = remove_repeats(
        documents(spark, rows), window_size, bucket_bytes, ranges
    ).collect()
    actual = to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == to_multiset(brute_force_dedup(rows, window_size))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0" * 7, b"\xff", b"ab", b"a" * 11]), max_size=60).map(
        b"".join
    )
)
def test_multikey_quicksort_matches_builtin_sort(text):
    starts = np.arange(max(len(text) - 20, 0))
    sorted_starts, is_group_start, _ = multikey_quicksort(
        np.frombuffer(text, np.uint8), starts, 21
    )
    windows = [text[start : start + 21] for start in sorted_starts]
    assert windows == sorted(text[start : start + 21] for start in starts)
    assert is_group_start.tolist() == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


def test_handles_edge_cases_periodic_texts_and_minimum_length_repeats(spark):
    exact_length = random_text("exact", 60)[:200]
    too_short = random_text("short", 60)[:199]
    internal_repeat = random_text("inner", 50)
    rows = [
        *edge_case_rows(),
        (100, f"<{exact_length}>"),
        (101, f"é{exact_length}è"),
        (102, f"<{too_short}>"),
        (103, f"[{too_short}]"),
        (104, f"1{internal_repeat}2{internal_repeat}3"),
        (105, "ab" * 100),
        (106, "cd" * 101),
        (107, "\0" * 300 + "tail"),
        (108, exact_length[:100]),
        (109, exact_length[100:]),
        (110, random_text("long", 30_000)[65_400:65_700]),
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=5_000)


def test_frequent_passage_is_compared_across_buckets(spark):
    rng = random.Random(1)
    passage = random_text("common", 45)
    affixes = [random_text(seed, 12) for seed in range(150)]
    rows = [
        (
            doc_id,
            rng.choice(affixes)
            + passage[: rng.choice([150, 190, 280])]
            + rng.choice(affixes),
        )
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=500)


@pytest.mark.parametrize("size", [16, 27, 45])
def test_low_entropy_random_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    fragments = ["a", "b", "\0"] + ["ab" * (size // 8)] * (size > 16) * 2
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, size, bucket_bytes=300)


def skewed_rows(count):
    """Return rows where one third are exact duplicates and another third share a passage."""
    text_factories = [
        lambda _: random_text("copy", 150),
        lambda n: random_text(n, 90) + random_text("shared", 60),
        lambda n: random_text(n, 150),
    ]
    return [(doc_id, text_factories[doc_id % 3](doc_id)) for doc_id in range(count)]


def bucket_sizes(spark, rows, bucket_bytes, ranges=None):
    """Return the in-memory size in bytes of each bucket, grouped by range partition."""

    def measure_buckets(batches):
        sizes = [len(bucket.data) for bucket in read_buckets(batches, 200)]
        yield pa.record_batch({"sizes": pa.array([sizes], pa.list_(pa.int64()))})

    texts_df = documents(spark, rows).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS text"
    )
    bucketed_df = partition_into_buckets(texts_df, 200, bucket_bytes, ranges)
    return [
        row.sizes
        for row in bucketed_df.mapInArrow(
            measure_buckets, "sizes array<long>"
        ).collect()
    ]


@pytest.mark.parametrize("count", [300, 3_000])
def test_bucket_size_stays_bounded_as_ranges_grow(spark, count):
    first_range, second_range = bucket_sizes(
        spark, skewed_rows(count), bucket_bytes=20_000, ranges=2
    )
    assert min(len(first_range), len(second_range)) > count // 60
    # Segments overlap, so they take up about three times the size of the source text.
    assert max(first_range + second_range) < 6 * 20_000


def test_ranges_are_balanced_and_range_count_grows_at_bucket_limit(spark, monkeypatch):
    monkeypatch.setattr("tiltyard.llm.suffix_buckets.USUAL_RANGES", 2)
    monkeypatch.setattr("tiltyard.llm.suffix_buckets.MOST_BUCKETS_PER_RANGE", 5)
    rows = skewed_rows(1_000)
    ranges = bucket_sizes(spark, rows, bucket_bytes=20_000)
    assert len(ranges) >= sum(len(text) for _, text in rows) / (5 * 20_000) > 4
    assert all(4 <= len(buckets) <= 6 for buckets in ranges)


def test_range_boundaries_for_100_tb_fit_in_5_mb():
    assert (
        choose_range_count(100 * 10**12 // BUCKET_BYTES) * sort_key_dtype(200).itemsize
        < 5 * 10**6
    )


@pytest.mark.parametrize("ranges", [1, 2, 9])
def test_finds_repeats_across_buckets_and_ranges(spark, ranges):
    assert_matches_brute_force(
        spark, skewed_rows(240), 200, bucket_bytes=3_000, ranges=ranges
    )


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    # These texts are intentionally invalid UTF-8.
    rows = [
        (1, b"a" + bytes(range(128, 256)) * 2),
        (2, b"b" + bytes(range(128, 256)) * 2),
        (3, b"\xff"),
    ]
    deduplicated_df = remove_repeats(documents_from_bytes(spark, rows)).select(
        "doc_id", "kept"
    )
    assert dict(deduplicated_df.collect()) == {1: b"a", 2: b"b", 3: b"\xff"}


def test_query_matches_brute_force(spark, small_tables):
    result_df = queries.repeat_removal(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert to_multiset(result_df.collect()) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated_text in brute_force_dedup(
            read_input_rows(small_tables, "documents", "doc_id", "text"), 200
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=1_000)
