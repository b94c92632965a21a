"""All keys and passwords in this module are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from statistics import NormalDist, fmean, pvariance

import numpy as np
import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    documents_from_bytes,
    write_table,
)
from tiltyard.llm import decoys, discovery, queries, randomness
from tiltyard.llm.discovery import RandomnessScorer, find_fdr_threshold
from tiltyard.llm.secret_scan import Scanner, find_secrets, redact_secrets

PRIOR_ONLY_SCORER = RandomnessScorer(np.zeros(decoys.NUM_STATES**2))
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactory2",
    "docs/api/v2/getting-started",
    "ABCDEFGHIJKLMNOP0123",
    "4000123412341234",
]


def random_key(seed, encoding, length):
    return "".join(
        random.Random(seed).choices(randomness.ALPHABETS[encoding], k=length)
    )


def reference_base_spans(text):
    patterns = (
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    matches = (
        (kind, match, min_length)
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_randomness_tests(string, alphabet, transition_probs):
    """Return the combined p-value of the randomness tests for one string, using the textbook formulas."""
    normal_sf = lambda z: NormalDist().cdf(-z)
    n = len(string)
    alphabet_size = len(alphabet)
    num_bins = max(min(n // 3, alphabet_size), 2)
    observed, bin_widths = (
        Counter(alphabet.index(char) * num_bins // alphabet_size for char in chars)
        for chars in (string, alphabet)
    )
    chi_squared = sum(
        (observed[bin_id] - n * width / alphabet_size) ** 2
        / (n * width / alphabet_size)
        for bin_id, width in bin_widths.items()
    )
    variance = 2 / (9 * (num_bins - 1))
    ranks = [sorted(alphabet).index(char) for char in string]
    median_crossings = sum(
        (2 * a < alphabet_size) != (2 * b < alphabet_size) for a, b in pairwise(ranks)
    )
    correlation = sum(
        (a - fmean(ranks)) * (b - fmean(ranks)) for a, b in pairwise(ranks)
    ) / (n * pvariance(ranks))
    p_product = normal_sf(
        ((chi_squared / (num_bins - 1)) ** (1 / 3) - 1 + variance) / variance**0.5
    )
    p_product *= (
        4
        * normal_sf(abs(2 * median_crossings - n + 1) / (n - 1) ** 0.5)
        * normal_sf(abs(correlation + 1 / n) * n**0.5)
    )
    fisher_p_value = p_product and p_product * (
        1 - math.log(p_product) + math.log(p_product) ** 2 / 2
    )

    log_probs = np.log(transition_probs) - np.log(transition_probs).mean()
    symbols = list(map(alphabet.index, string))
    row_means = log_probs.mean(axis=1)
    column_means = log_probs.mean(axis=0)
    log_likelihood = (
        column_means[symbols[0]]
        + sum(log_probs[pair] for pair in pairwise(symbols))
        + row_means[symbols[-1]]
    )
    null_variance = n * (row_means + column_means).var() + (n - 1) * (
        log_probs.var() - row_means.var() - column_means.var()
    )
    return min(
        fisher_p_value / 0.2, normal_sf(log_likelihood / null_variance**0.5) / 0.8, 1
    )


def reference_discoveries(texts, candidates):
    """Return the candidates accepted by the Benjamini-Hochberg step-up procedure, applied per stratum."""
    words = [
        word
        for text in texts
        for word in re.findall("[A-Za-z0-9+/_-]+", text)
        if len(word) < 16
    ]
    transition_counts = np.zeros((decoys.NUM_STATES, decoys.NUM_STATES))
    for char, next_char in (pair for word in words for pair in pairwise(f" {word} ")):
        transition_counts[
            decoys.CHARACTERS.find(char), decoys.CHARACTERS.find(next_char)
        ] += 1
    scorer = RandomnessScorer(transition_counts)
    strata = defaultdict(dict)
    accepted = set()
    for candidate in candidates:
        encoding, _ = stratum = discovery.Stratum.of(candidate)
        p_value = reference_randomness_tests(
            candidate, randomness.ALPHABETS[encoding], scorer.chain(encoding).chances
        )
        strata[stratum][candidate] = (
            int(10 * math.log10(p_value / 0.01)) if p_value >= 0.01 else -1
        )
    stratum_fdr = 0.05 / len(strata)
    for (encoding, length), scores in strata.items():
        block_seeds = range(
            discovery.num_decoy_blocks(Counter(scores.values()), stratum_fdr)
            if max(scores.values()) >= 0
            else 1
        )
        decoy_strings = pa.concat_arrays(
            [scorer.chain(encoding).draw(4096, length, seed) for seed in block_seeds]
        )
        null_scores = scorer.grades(decoy_strings, encoding)
        p_values = {
            candidate: (1 + (null_scores >= score).sum()) / (1 + len(null_scores))
            for candidate, score in scores.items()
        }
        passing_p_values = [
            p
            for rank, p in enumerate(sorted(p_values.values()), 1)
            if p <= stratum_fdr * rank / len(scores)
        ]
        accepted |= {
            candidate
            for candidate, p_value in p_values.items()
            if p_value <= max(passing_p_values, default=0)
        }
    return accepted


@pytest.fixture(scope="module")
def source_code():
    return [
        path.read_text("utf-8")
        for path in sorted(Path(pyspark.__file__).parent.glob("[ms][lq]*/*.py"))
    ]


@pytest.fixture(scope="module")
def identifiers(source_code):
    return sorted(
        {
            name
            for text in source_code
            for name in re.findall(r"\b[A-Za-z_]{16,}\b", text)
        }
    )


def find_random_strings(spark, texts):
    spans_df = find_secrets(documents(spark, list(enumerate(texts)))).selectExpr(
        "doc_id", "inline(spans)"
    )
    return [
        texts[span.doc_id][span.start : span.end]
        for span in spans_df.collect()
        if span.kind == "random"
    ]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
@pytest.mark.parametrize("length", [16, 40, 400])
def test_random_keys_have_approximately_uniform_p_values(encoding, length):
    keys = [random_key(seed, encoding, length) for seed in range(5_000)]
    transition_probs = PRIOR_ONLY_SCORER.chain(encoding).chances
    p_values = randomness.run_randomness_tests(
        pa.array(keys), encoding, transition_probs
    )
    assert np.mean(p_values < 0.001) <= 0.01 and 0.4 < np.mean(p_values < 0.5) < 0.6
    expected = [
        reference_randomness_tests(
            key, randomness.ALPHABETS[encoding], transition_probs
        )
        for key in keys[:20]
    ]
    assert p_values[:20] == pytest.approx(expected, rel=1e-4)


def test_each_randomness_test_detects_its_target_pattern():
    def compute_p_value(test_fn, symbols, *args):
        return test_fn(np.array(symbols), np.array([0, len(symbols)]), *args)[0]

    assert compute_p_value(randomness.uniformity, [0, 15, 15, 0] * 12, 16) < 1e-6
    assert compute_p_value(randomness.uniformity, list(range(16)) * 3, 16) > 0.5
    assert (
        compute_p_value(randomness.runs, [3, 12] * 24, 16)
        < 1e-6
        < 0.5
        < compute_p_value(randomness.runs, [0, 15, 15, 0] * 12, 16)
    )
    assert compute_p_value(randomness.serial_correlation, list(range(48))) < 1e-6
    assert compute_p_value(randomness.serial_correlation, [0, 9, 9, 0] * 12) > 0.5
    identifier_symbols = list(
        map(randomness.ALPHABETS["letters"].index, "AnalysisException")
    )
    assert (
        compute_p_value(
            randomness.directed,
            identifier_symbols,
            PRIOR_ONLY_SCORER.chain("letters").chances,
        )
        < 1e-4
    )


@pytest.mark.parametrize("encoding", randomness.ALPHABETS)
def test_generates_decoys_for_every_stratum_without_a_corpus(encoding):
    chain = PRIOR_ONLY_SCORER.chain(encoding)
    for length in discovery.STRATUM_MIN_LENGTHS:
        decoy_strings = chain.draw(200, length, seed=0).to_pylist()
        assert len(set(decoy_strings)) == 200 and set(map(len, decoy_strings)) == {
            length
        }
        assert set(b"".join(decoy_strings).decode()) <= set(
            randomness.ALPHABETS[encoding]
        )
    assert (
        np.mean(
            PRIOR_ONLY_SCORER.grades(pa.array(decoy_strings), encoding)
            == discovery.FAILED_SCORE
        )
        > 0.95
    )


def test_infers_narrowest_encoding():
    expected = {"c0ffee": "hex", "MZXW6": "base32", "aZ9": "base62", "a+Z": "base64"}
    assert {text: randomness.infer_encoding(text) for text in expected} == expected


def test_fdr_threshold_increases_as_more_decoys_pass():
    candidate_histogram = Counter({-1: 40, 3: 30, 25: 30})
    assert find_fdr_threshold(candidate_histogram, Counter({-1: 1_000}), 0.05) == 3
    assert (
        find_fdr_threshold(
            candidate_histogram, Counter({-1: 800, 5: 190, 26: 10}), 0.05
        )
        == 25
    )
    assert (
        find_fdr_threshold(candidate_histogram, Counter({-1: 800, 26: 200}), 0.05)
        == math.inf
    )


def test_fdr_threshold_is_infinite_with_too_few_decoys():
    thresholds = [
        find_fdr_threshold(Counter({20: 1}), Counter({-1: count}), 0.05)
        for count in (0, 18, 19)
    ]
    assert thresholds == [math.inf, math.inf, 20]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 API_key' : 'abc.def'", [("assign", 2, 21)]),
        ("token=abcde to\u212aen=abcdef", []),
        ("xAKIA" + "Z" * 16 + " AKIA" + "Z" * 15, [("access", 1, 21)]),
        ("secret=" + "a1" * 12 + " " + "b" * 23, [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_detects_known_secret_patterns(text, expected):
    spans = Scanner(PRIOR_ONLY_SCORER, marks={}).spans(pa.array([text])).get(0, [])
    assert [span[:3] for span in spans] == expected == reference_base_spans(text)


def test_detects_standalone_keys_but_not_identifiers(spark):
    keys = {
        seed: random_key(seed, ("base62", "base64", "base32")[seed % 3], 32)
        for seed in range(90)
    }
    injected_strings = keys | {
        100 + i: NON_SECRET_STRINGS[i % len(NON_SECRET_STRINGS)] for i in range(60)
    }
    texts = {
        doc_id: f"{random_text(doc_id, 150)} é {string} end"
        for doc_id, string in injected_strings.items()
    }
    detected = {
        row.doc_id: texts[row.doc_id][span.start : span.end]
        for row in find_secrets(documents(spark, list(texts.items()))).collect()
        for span in row.spans
    }
    assert detected.keys() <= keys.keys()
    assert len(detected.items() & keys.items()) >= 85


@pytest.mark.parametrize(
    "setting",
    ["raise {} now", "Этот длинный текст написан без латиницы. {}", "source code"],
)
def test_ignores_real_identifiers_and_detects_keys_among_them(
    spark, source_code, identifiers, setting
):
    texts = (
        source_code
        if setting == "source code"
        else list(map(setting.format, identifiers))
    )
    key_formats = [
        (encoding, length)
        for encoding in ("base32", "base62", "base64url", "letters")
        for length in (20, 32, 44)
    ]
    keys = {
        random_key(seed, *key_formats[seed % len(key_formats)]) for seed in range(120)
    }
    assert len(identifiers) > 1_000 and find_random_strings(spark, texts) == []
    detected = find_random_strings(spark, texts + sorted(keys))
    assert len(keys.intersection(detected)) >= 0.9 * len(keys)
    assert sum(
        not any(string in key for key in keys) for string in detected
    ) <= 0.05 * len(detected)


def test_classifies_single_candidate_correctly(spark):
    key = random_key(1, "base62", 32)
    assert find_random_strings(spark, ["raise AnalysisException now"]) == []
    assert find_random_strings(
        spark, [f"密钥 {key}"] + ["raise AnalysisException now"] * 500
    ) == [key]


def test_redaction_handles_mixed_case_column_names_and_invalid_utf8(spark):
    # Both texts are intentionally invalid UTF-8.
    input_df = documents_from_bytes(
        spark, [(1, b"\xff password=hunter22"), (2, b"\xff")]
    ).toDF("doc_id", "Text")
    redacted_df = redact_secrets(
        input_df.withColumn("N_Chars", F.lit(-1)), length_column="n_chars"
    )
    assert redacted_df.columns == ["doc_id", "Text", "N_Chars"]
    actual = {
        (bytes(text), n_chars)
        for text, n_chars in redacted_df.select(
            F.col("Text").cast("binary"), "N_Chars"
        ).collect()
    }
    assert actual == {("\ufffd password=[REDACTED]".encode(), 21), (b"\xff", -1)}


def test_query_random_spans_match_reference(spark, tmp_path, identifiers):
    keys = [
        random_key(seed, ("base62", "letters", "base32")[seed % 3], 16 + seed % 20)
        for seed in range(150)
    ]
    candidates = keys + [
        name
        for name in identifiers
        if re.fullmatch("[A-Za-z]+[a-z][A-Z][A-Za-z]+", name)
    ]
    texts = [
        f"{random_text(doc_id, 5)} é {candidate}"
        for doc_id, candidate in enumerate(candidates)
    ]
    write_table(documents(spark, list(enumerate(texts))), tmp_path, "documents")
    accepted = reference_discoveries(texts, candidates)
    assert 100 < len(accepted) < 150
    assert dict(
        queries.secret_report(spark, str(tmp_path)).select("doc_id", "spans").collect()
    ) == {
        doc_id: (
            f"random:{len(text) - len(candidate)}:{len(text)}"
            if candidate in accepted
            else ""
        )
        for doc_id, (text, candidate) in enumerate(zip(texts, candidates))
    }


def test_redaction_replaces_only_secrets(spark):
    long_text = random_text("long", 30_000)
    secret_rows = [
        (70, f"{long_text} token = \"{'ab12' * 8}\" é"),
        *[(None, "AKIA" + "Q7" * 8 + " password=hunter22")] * 2,
    ]
    expected_rows = [
        (70, f'{long_text} token = "[REDACTED]" é'),
        *[(None, "[REDACTED] password=[REDACTED]")] * 2,
    ]
    input_df = documents(spark, edge_case_rows() + secret_rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted_df = redact_secrets(input_df, length_column="n_chars")

    assert redacted_df.dtypes == input_df.dtypes
    assert to_multiset(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == to_multiset(
        [(*row, -1) for row in edge_case_rows()]
        + [(*row, len(row[1])) for row in expected_rows]
    )
    assert [row.spans for row in find_secrets(redacted_df).collect()] == [
        []
    ] * input_df.count()


def test_query_pattern_spans_match_reference(spark, supplied_tables):
    data_dir = str(supplied_tables / "sf0.01")
    expected = []
    for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text"):
        spans = reference_base_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.secret_report(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
