"""Detect secrets using known patterns and randomness tests with false discovery rate (FDR) control.

Every long run of key characters is a candidate and is tested in its inferred encoding (``randomness``). Its score
threshold depends on how often decoys modeled on the corpus's own identifiers score as high (``discovery``, ``decoys``).

The first pass counts character transitions in ordinary words, the second counts distinct candidates by score, and the
third applies the thresholds. Only counts and hashes are shuffled, so no secret is written to a scratch file.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_digest

from tiltyard.llm.arrays import apply_in_slices, slice_batches
from tiltyard.llm.corpus import document_id, valid_utf8_text, row_struct
from tiltyard.llm.decoys import NUM_STATES, count_transitions
from tiltyard.llm.discovery import (
    STRATUM_MIN_LENGTHS,
    RandomnessScorer,
    Stratum,
    compute_score_thresholds,
)

FALSE_DISCOVERY_RATE = 0.05
REDACTED = "[REDACTED]"
SECRET_KINDS = ("assign", "access", "hex", "random")

# Known secret patterns: a value assigned to a sensitive keyword, an access key id, and a long hex string.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

_MIN_CANDIDATE_LENGTH = STRATUM_MIN_LENGTHS[0]
_CANDIDATE_PATTERN = re.compile(
    f"([A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_LENGTH},}})={{0,2}}"
)
_ALPHANUMERIC_PATTERN = re.compile(f"[A-Za-z0-9]{{{_MIN_CANDIDATE_LENGTH},}}")
_WORD_OR_NUMBER_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z]+")
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_KEYWORDS})|[A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_LENGTH}}}"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long>>"
_GRADES_SCHEMA = pa.schema(
    {"encoding": "string", "length": "int64", "grade": "int64", "digest": "binary"}
)


class Span(NamedTuple):
    """The location of a secret as code point offsets, end exclusive.

    For an assignment, ``start`` is the offset of the keyword and ``value_start`` is the offset of the value.
    """

    kind: str
    start: int
    end: int
    value_start: int


class Scanner(NamedTuple):
    """Detects secrets that match a known pattern, and random strings whose score meets their stratum's threshold."""

    grader: RandomnessScorer
    marks: Mapping[Stratum, float]

    @classmethod
    def calibrated(cls, documents: DataFrame, false_discovery_rate: float) -> "Scanner":
        """Build a scanner calibrated on the given documents.

        At most one count per character pair and 22 counts per stratum are collected to the driver.
        """
        if not 0 < false_discovery_rate <= 1:
            raise ValueError("the false-discovery rate must be above 0 and at most 1")
        texts = documents.select(valid_utf8_text())
        transition_counts = np.zeros(NUM_STATES**2, np.int64)
        for transition, count in (
            texts.mapInArrow(_count_steps, "step long, n long")
            .groupBy("step")
            .sum("n")
            .collect()
        ):
            transition_counts[transition] = count
        scorer = RandomnessScorer(transition_counts)
        score_counts = defaultdict(Counter)
        scored_df = texts.mapInArrow(
            partial(_grade_candidates, scorer), from_arrow_schema(_GRADES_SCHEMA)
        ).distinct()
        for encoding, length, score, count in (
            scored_df.groupBy("encoding", "length", "grade").count().collect()
        ):
            score_counts[Stratum(encoding, length)][score] = count
        return cls(
            scorer,
            compute_score_thresholds(
                documents.sparkSession, score_counts, scorer, false_discovery_rate
            ),
        )

    def spans(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the secret spans keyed by row index, omitting texts without secrets."""
        spans_by_row, candidates = {}, {}
        for row, text in _prefilter_texts(texts):
            spans_by_row[row] = _match_known_patterns(text)
            candidates[row] = list(_find_candidates(text, spans_by_row[row]))
        scored = self.grader.graded(
            {
                string
                for row_candidates in candidates.values()
                for _, _, string in row_candidates
            }
        )
        accepted = {
            string
            for string, stratum, score in scored
            if score >= self.marks.get(stratum, math.inf)
        }
        for row, spans in spans_by_row.items():
            last_end = 0
            for start, end, string in candidates[row]:
                if end > last_end and string in accepted:
                    spans.append(Span("random", start, end, start))
                    last_end = end
            spans.sort(key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        return {row: spans for row, spans in spans_by_row.items() if spans}


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start and then in ``SECRET_KINDS`` order.

    Spans of different kinds may overlap, but a random string contained in another span is omitted. Null and empty texts
    have no spans, long texts are scanned in full, and invalid UTF-8 bytes are treated as U+FFFD. Each distinct string
    counts once towards the false discovery rate. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    scanner = Scanner.calibrated(documents, false_discovery_rate)
    span_type = pa.struct(
        [("kind", pa.string()), *((name, pa.int64()) for name in Span._fields[1:])]
    )

    def scan_slice(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.spans(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(span_type),
        )

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return apply_in_slices(scan_slice, texts)

    return documents.select(document_id(), scan(valid_utf8_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``REDACTED``, keeping all rows and columns. Null texts stay null.

    If ``length_column`` exists, it is updated with the new length of each redacted text. Both column names are
    resolved according to ``spark.sql.caseSensitive``, so matching is case-insensitive by default.
    """
    scanner = Scanner.calibrated(documents, false_discovery_rate)

    def redact_slice(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact(texts[row].as_py(), spans)
            for row, spans in scanner.spans(texts).items()
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return apply_in_slices(redact_slice, texts)

    scanned_df = documents.select(
        row_struct(), redact(valid_utf8_text()).alias("redacted")
    )
    normalize = (
        str
        if documents.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    updates = {"text": F.col("redacted")} | (
        {normalize(length_column): F.length("redacted")} if length_column else {}
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns |= {
        name: F.coalesce(updates[normalize(name)], original)
        for name, original in columns.items()
        if normalize(name) in updates
    }
    return scanned_df.select(*(column.alias(name) for name, column in columns.items()))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).tolist():
        yield row, texts[row].as_py()


def _match_known_patterns(text: str) -> list[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    spans = [Span("assign", *match.span(), match.start(2)) for match in assignments]
    for kind, pattern in _KEY_PATTERNS.items():
        spans += [
            Span(kind, *match.span(), match.start()) for match in pattern.finditer(text)
        ]
    return spans


def _find_candidates(
    text: str, known_spans: Iterable[Span]
) -> Iterator[tuple[int, int, str]]:
    """Yield each long run of key characters, followed by its long alphanumeric segments.

    Plain words, numbers and strings fully covered by ``known_spans`` are skipped.
    """
    is_known = bytearray(len(text))
    for span in known_spans:
        is_known[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        segments = (
            []
            if match[1].isalnum()
            else _ALPHANUMERIC_PATTERN.finditer(text, *match.span(1))
        )
        for (start, end), string in [
            (match.span(), match[1]),
            *((segment.span(), segment[0]) for segment in segments),
        ]:
            if (
                not _WORD_OR_NUMBER_PATTERN.fullmatch(string)
                and is_known.find(0, start, start + len(string)) >= 0
            ):
                yield start, end, string


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_STATES**2, np.int64)
    for batch in slice_batches(batches):
        counts += count_transitions(batch["text"], _MIN_CANDIDATE_LENGTH - 1)
    yield pa.record_batch({"step": np.flatnonzero(counts), "n": counts[counts > 0]})


def _grade_candidates(
    grader: RandomnessScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        candidates = {
            string
            for _, text in _prefilter_texts(batch["text"])
            for _, _, string in _find_candidates(text, _match_known_patterns(text))
        }
        if rows := [
            (*stratum, score, xxh64_digest(string.encode()))
            for string, stratum, score in grader.graded(candidates)
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), _GRADES_SCHEMA)


def _redact(text: str, spans: Iterable[Span]) -> str:
    segments, last_end = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= last_end:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return REDACTED.join([*segments, text[last_end:]])
