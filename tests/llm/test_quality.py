import base64
import math
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    read_input_rows,
    documents_from_bytes,
)
from tiltyard.llm import queries
from tiltyard.llm.quality import (
    DEFAULT_BANDS,
    OutlierFences,
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
)
from tiltyard.llm.quality_measures import compute_text_metrics

COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()


def reference_compression_ratio(data):
    # Exclude the nine header bytes at the start of the Zstandard frame.
    return (
        len(zstandard.ZstdCompressor(3, write_content_size=False).compress(data)) - 9
    ) / len(data)


def get_length_bucket(data):
    return round(2 * math.log2(len(data)))


def is_in_band(data, fitted_bands):
    size = min(max(len(data), DEFAULT_BANDS[0][0]), DEFAULT_BANDS[-1][0])
    left, right = next(pair for pair in pairwise(DEFAULT_BANDS) if size <= pair[1][0])
    weight = math.log2(size / left[0]) / math.log2(right[0] / left[0])
    default_band = tuple(left[i] + weight * (right[i] - left[i]) for i in (1, 2))
    bands = (default_band, fitted_bands.get(get_length_bucket(data), default_band))
    return all(
        min_ratio <= reference_compression_ratio(data) <= max_ratio
        for min_ratio, max_ratio in bands
    )


def reference_bands(texts):
    ratios = defaultdict(list)
    raw_bands = {}
    bands = {}
    for data in {
        text.encode() for text in texts if not reference_quality_row(None, text)[-2]
    }:
        ratios[get_length_bucket(data)].append(
            float(
                Decimal(str(reference_compression_ratio(data))).quantize(
                    Decimal("0.001"), ROUND_HALF_UP
                )
            )
        )
    for bucket in sorted(
        bucket for bucket, values in ratios.items() if len(values) >= 20
    ):
        q1, median, q3 = np.quantile(ratios[bucket], [0.25, 0.5, 0.75])
        raw_bands[bucket] = min(q1 - 1.5 * (q3 - q1), 0.95 * median), max(
            q3 + 3 * (q3 - q1), 1.2 * median
        )
    for i, (bucket, (min_ratio, max_ratio)) in enumerate(raw_bands.items()):
        neighbours = [
            band for j, band in enumerate(raw_bands.values()) if abs(j - i) == 1
        ]
        min_ratios, max_ratios = zip(*neighbours or raw_bands.values())
        bands[bucket] = min(min_ratio, max(min_ratios)), max(max_ratio, min(max_ratios))
    return bands


def reference_quality_row(doc_id, text, fitted_bands=None):
    fitted_bands = fitted_bands or {}
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    data = text.encode()
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    chunks = [data[start : start + 2048] for start in range(0, len(data), 2048)]
    outlier_bytes = sum(
        len(chunk)
        for chunk in chunks
        if not is_in_band(chunk, fitted_bands if len(chunk) == 2048 else {})
    )
    is_kept = (
        not base_failed
        and is_in_band(data, fitted_bands)
        and outlier_bytes <= 0.3 * len(data)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        is_kept,
    )


def random_encoded_text(seed, size):
    """Return random bytes as line-wrapped Base64, like a MIME attachment."""
    return base64.encodebytes(random.Random(seed).randbytes(size)).decode()


def boilerplate_text(num_lines):
    """Return text that is almost entirely boilerplate but has no repeated word 5-grams."""
    return "\n".join(f"{'=' * 60}entry-{i}{'=' * 60}" for i in range(num_lines))


def test_edge_case_and_random_texts_match_reference(spark):
    rng, fragments = random.Random(5), [
        "a",
        "b",
        "é#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "a b a b ",
    ]
    rows = [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(200)
    ] + edge_case_rows()
    rows += [
        (400 + i, random_text(i, 900) + random_encoded_text(i, 300 * i))
        for i in range(30)
    ]
    result_df = evaluate_quality(documents(spark, rows)).select(COLUMNS)
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_quality_row(*row) for row in rows
    )


def test_reports_each_rejection_reason(spark):
    ngram = random_text("run", 5)
    texts_by_reason = {
        "few words": random_text(1, 9),
        "repeated words": f"{ngram} {random_text(2, 39)} {ngram}",
        "repetitive": boilerplate_text(50),
        "incompressible": random_encoded_text(3, 6_000),
        "repetitive chunks": random_text(4, 3_000) + boilerplate_text(150),
        "incompressible chunks": boilerplate_text(70)
        + random_text(5, 3_000)
        + random_encoded_text(5, 9_000),
    }
    valid_texts = [
        random_text(6, 10),
        f"{ngram} {random_text(7, 40)} {ngram}",
        random_text(8, 6_000) + random_encoded_text(8, 3_000),
        random_text(9, 300_000),
    ]
    rows = list(enumerate([*texts_by_reason.values(), *valid_texts]))
    results = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.reason for row in results] == [
        *texts_by_reason,
        *[None] * len(valid_texts),
    ]
    assert [row.base_failed for row in results] == [True] * 2 + [False] * 8


def test_default_bands_keep_real_prose(spark):
    results = (
        evaluate_quality(documents(spark, list(enumerate(topics.values()))))
        .filter("NOT base_failed")
        .collect()
    )
    assert len(results) > 50 and all(row.kept for row in results)


def pad_with_symbols(text):
    return text.replace(" ", "*** ")


def make_normal_rows(count):
    return [
        (seed, random_text(seed, int(80 * 16 ** (seed / count))))
        for seed in range(count)
    ]


def test_bands_fitted_to_trusted_texts_are_tighter_than_defaults(spark):
    rules = QualityRules()
    bands = fit_bands(
        compute_text_metrics(documents(spark, make_normal_rows(400)), rules.chunk_bytes)
    )
    padded_texts = [
        random_text("padded", 200).replace(" ", " " * 6),
        random_text("mostly", 9_000) + pad_with_symbols(random_text("partly", 3_500)),
    ]
    input_df = documents(
        spark,
        list(
            enumerate(
                [*padded_texts, random_text("fine", 200), random_text("long", 12_000)]
            )
        ),
    )
    result_df = apply_quality_rules(
        compute_text_metrics(input_df, rules.chunk_bytes), rules, bands
    ).orderBy("doc_id")
    assert evaluate_quality(input_df).filter("NOT kept").isEmpty()
    assert [row.reason for row in result_df.collect()] == [
        "repetitive",
        "repetitive chunks",
        None,
        None,
    ]


def test_fitted_bands_are_robust_to_duplicates_near_duplicates_and_other_languages(
    spark,
):
    to_cyrillic = str.maketrans("aeioulmnrst", "аеиоулмнрст")
    clean_rows = [(*row, None) for row in make_normal_rows(400)]
    clean_rows += [
        (1_000 + seed, f"{random_text('popular', 160)} {seed}", None)
        for seed in range(500)
    ]
    clean_rows += [
        (2_000 + seed, text.translate(to_cyrillic), "ru")
        for seed, text in make_normal_rows(40)
    ]
    low_quality_rows = [
        (3_000 + i, pad_with_symbols(random_text("spam", 220)), None)
        for i in range(500)
    ] + [(None, None, None)]
    input_df = spark.createDataFrame(
        clean_rows + clean_rows[:3] + low_quality_rows,
        "doc_id long, text string, lang string",
    )
    input_df = input_df.withColumns(
        {name: F.lit("extra") for name in ("kind", "stratum", "least", "key", "row")}
    )
    filtered_df = drop_low_quality(input_df, fences=OutlierFences(), kind="lang")
    assert filtered_df.columns == input_df.columns
    assert to_multiset(
        filtered_df.select("doc_id", "text", "lang").collect()
    ) == to_multiset(clean_rows + clean_rows[:3])


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text is intentionally invalid UTF-8.
    result_df = evaluate_quality(documents_from_bytes(spark, [(1, b"a\xff b")])).select(
        COLUMNS
    )
    assert result_df.collect() == [reference_quality_row(1, "a� b")]


def test_query_matches_reference(spark, supplied_tables):
    data_dir = str(supplied_tables / "sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    assert result_df.dtypes[:8] == list(zip(COLUMNS, ["bigint"] * 6 + ["boolean"] * 2))
    rows = read_input_rows(data_dir, "documents", "doc_id", "text", "lang")
    bands_by_lang = {
        lang: reference_bands(text for _, text, row_lang in rows if row_lang == lang)
        for lang in {row[2] for row in rows}
    }
    assert to_multiset(result_df.select(COLUMNS).collect()) == to_multiset(
        reference_quality_row(*row[:2], bands_by_lang[row[2]]) for row in rows
    )


def test_query_rejects_most_low_quality_documents_missed_by_base_rules_and_keeps_good_ones(
    spark, supplied_tables
):
    data_dir = str(supplied_tables / "sf0.1")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rate_by_label[0] < 0.5 and keep_rate_by_label[1] > 0.995


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark):
    result_df = evaluate_quality(spark.createDataFrame([], "doc_id long, text string"))
    assert result_df.collect() == [] and "Exchange" not in get_executed_plan(result_df)
    assert (
        evaluate_quality(documents(spark, []), fences=OutlierFences()).collect() == []
    )


def test_rejects_unsorted_bands():
    with pytest.raises(ValueError, match="ascending"):
        QualityRules(bands=DEFAULT_BANDS[::-1])
