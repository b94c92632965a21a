"""Quality filtering based on word counts, repetition and bands of accepted Zstandard compression ratios.

Prose has a typical compression ratio for its length. Text far below that ratio is repetitive, and text far above it
is noise or encoded data. Each document is evaluated both as a whole, which detects repeats at any distance within the
compressor's window, and in fixed-size chunks, which detects local junk that would otherwise average out.

The fixed bands are wide because they must cover every writing system. For a given language and length, prose varies by
only a few percent, so bands fitted to the corpus also catch milder junk, such as words padded with symbols. The text
is read once and never shuffled; fitting shuffles one hash per document and then only histograms.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.llm.corpus import materialize_join_keys, row_key, row_struct
from tiltyard.llm.quality_measures import COUNT_COLUMNS, compute_text_metrics
from tiltyard.sinks.scratch import materialize

# (length in bytes, min ratio, max ratio), where the ratio is compressed / uncompressed size. Source code and prose in
# Latin, Cyrillic and East Asian scripts fall well within these. Up to 256 bytes, even prose may not compress at all.
DEFAULT_BANDS = (
    (64, 0.25, 1.00),
    (256, 0.22, 1.00),
    (1_024, 0.18, 0.82),
    (2_048, 0.16, 0.73),
    (4_096, 0.14, 0.69),
    (16_384, 0.12, 0.65),
    (65_536, 0.10, 0.62),
    (1_048_576, 0.08, 0.62),
)

_LENGTH_BINS_PER_DOUBLING = 2
_LEAST, _GREATEST = 1, 2

Bands = tuple[tuple[int, float, float], ...]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Up to ``max_chunk_share`` of its bytes may be in chunks outside their band."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Bands = DEFAULT_BANDS
    chunk_bytes: int = 2_048
    max_chunk_share: float = 0.3

    def __post_init__(self):
        lengths = [band[0] for band in self.bands]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(lengths[0], self.chunk_bytes) < 1
        ):
            raise ValueError(
                "the bands need positive, ascending lengths, and a chunk at least one byte"
            )


@dataclass(frozen=True)
class OutlierFences:
    """Width of a fitted band, as multiples of the interquartile range with a minimum fraction of the median.

    Defaults to Tukey's inner fence below and outer fence above, because names and numbers raise clean text's ratio.
    """

    ranges_below: float = 1.5
    ranges_above: float = 3.0
    share_below: float = 0.05
    share_above: float = 0.2
    min_texts: int = 20


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    fences: OutlierFences | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, rejection ``reason`` and compression metrics.

    See ``compute_text_metrics`` for the counts and ``ratio``. ``base_failed`` means too few words or too many repeated
    words. The two share columns are the fractions of a text's bytes in chunks below and above their band. Values
    exactly at a threshold pass.

    Without ``fences``, rows are evaluated independently against the fixed bands, with no shuffle. With ``fences``,
    ``fit_bands`` narrows the bands over all documents, separately for each value of the ``kind`` column (e.g. language).

    Null or empty text has no words, long texts are read in full, and invalid UTF-8 bytes count as U+FFFD. A null kind
    forms its own group. Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    metrics_df = compute_text_metrics(documents, rules.chunk_bytes, kind)
    if fences is None:
        return apply_quality_rules(metrics_df, rules)
    materialized_df = materialize(metrics_df)
    return apply_quality_rules(
        materialized_df, rules, materialize(fit_bands(materialized_df, rules, fences))
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    fences: OutlierFences | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected_df = evaluate_quality(documents, rules, fences, kind).filter("NOT kept")
    rejected_keys = materialize_join_keys(
        rejected_df.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    return (
        documents.select(row_struct(), row_key())
        .join(rejected_keys, "key", "anti")
        .select("row.*")
    )


def fit_bands(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    fences: OutlierFences = OutlierFences(),
) -> DataFrame:
    """Fit the ``least`` and ``greatest`` accepted ratio per ``stratum``: a kind and a length bucket (two per doubling).

    Each distinct text that passes the base rules counts once. Near-duplicates could still dominate a stratum and narrow
    its band, so each bound is relaxed to be at least as lenient as the stricter of the two adjacent length buckets.
    """
    valid_df = metrics_df.filter(~_is_too_short(rules) & ~_is_repetitive(rules))
    ratios_df = valid_df.select(
        _stratum(F.col("n_bytes")).alias("stratum"),
        F.round("ratio", 3).alias("ratio"),
        "text_hash",
    )
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles")
    strata_df = (
        ratios_df.distinct()
        .groupBy("stratum")
        .agg(quartiles, F.count("*").alias("texts"))
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    min_ratio = F.least(
        q1 - fences.ranges_below * (q3 - q1), median * (1 - fences.share_below)
    )
    max_ratio = F.greatest(
        q3 + fences.ranges_above * (q3 - q1), median * (1 + fences.share_above)
    )
    window = Window.partitionBy("stratum.kind").orderBy("stratum.length_class")
    return strata_df.filter(F.col("texts") >= fences.min_texts).select(
        "stratum",
        F.least(
            min_ratio,
            F.greatest(F.lag(min_ratio).over(window), F.lead(min_ratio).over(window)),
        ).alias("least"),
        F.greatest(
            max_ratio,
            F.least(F.lag(max_ratio).over(window), F.lead(max_ratio).over(window)),
        ).alias("greatest"),
    )


def apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules, fitted_bands: DataFrame | None = None
) -> DataFrame:
    """Build the ``evaluate_quality`` result from precomputed metrics. ``fitted_bands`` may come from another corpus."""
    for name, size in (
        ("band", F.col("n_bytes")),
        ("chunk_band", F.lit(rules.chunk_bytes)),
    ):
        min_ratio, max_ratio = (
            _interpolate_limit(rules.bands, side, size) for side in (_LEAST, _GREATEST)
        )
        if fitted_bands is not None:
            metrics_df = metrics_df.withColumn("stratum", _stratum(size)).join(
                fitted_bands, "stratum", "left"
            )
            min_ratio = F.greatest(min_ratio, "least")
            max_ratio = F.least(max_ratio, "greatest")
        band = F.struct(min_ratio.alias("least"), max_ratio.alias("greatest"))
        metrics_df = metrics_df.withColumn(name, band).drop("least", "greatest")

    share_columns = {
        "repetitive_share": _outlier_chunk_share(rules, _LEAST),
        "incompressible_share": _outlier_chunk_share(rules, _GREATEST),
    }
    has_bad_chunks = (
        F.expr("repetitive_share + incompressible_share") > rules.max_chunk_share
    )
    reason = (
        F.when(_is_too_short(rules), "few words")
        .when(_is_repetitive(rules), "repeated words")
        .when(F.expr("ratio < band.least"), "repetitive")
        .when(F.expr("ratio > band.greatest"), "incompressible")
        .when(
            has_bad_chunks & F.expr("repetitive_share >= incompressible_share"),
            "repetitive chunks",
        )
        .when(has_bad_chunks, "incompressible chunks")
    )
    return metrics_df.withColumns(share_columns).select(
        "doc_id",
        *COUNT_COLUMNS,
        (_is_too_short(rules) | _is_repetitive(rules)).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "text_hash",
        "n_bytes",
        "ratio",
        F.col("band.least").alias("least_ratio"),
        F.col("band.greatest").alias("greatest_ratio"),
        *share_columns,
    )


def _is_too_short(rules: QualityRules) -> Column:
    return F.col("n_words") < rules.min_words


def _is_repetitive(rules: QualityRules) -> Column:
    return 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")


def _stratum(size: Column) -> Column:
    return F.struct(
        "kind",
        F.round(_LENGTH_BINS_PER_DOUBLING * F.log2(size))
        .cast("int")
        .alias("length_class"),
    )


def _interpolate_limit(bands: Bands, side: int, size: Column) -> Column:
    """Interpolate the lower or upper ratio limit for ``size`` between its two nearest bands, on a log scale."""
    limit = F.lit(float(bands[0][side]))
    log_size = F.log2(F.greatest(size, F.lit(1)))
    for band, next_band in pairwise(bands):
        fraction = (log_size - math.log2(band[0])) / math.log2(next_band[0] / band[0])
        limit += (next_band[side] - band[side]) * F.least(
            F.greatest(fraction, F.lit(0.0)), F.lit(1.0)
        )
    return limit


def _outlier_chunk_share(rules: QualityRules, side: int) -> Column:
    """Return the fraction of a text's bytes in chunks that violate the lower or upper ratio limit.

    A trailing partial chunk is checked against the fixed limit for its own size.
    """

    def is_outlier(ratio: Column, limit: Column) -> Column:
        return ratio < limit if side == _LEAST else ratio > limit

    num_full_chunks = F.floor(F.col("n_bytes") / rules.chunk_bytes).cast("int")
    tail_bytes = F.col("n_bytes") % rules.chunk_bytes
    limit = F.col("chunk_band")["least" if side == _LEAST else "greatest"]
    num_outlier_chunks = F.size(
        F.filter(
            F.slice("chunk_ratios", 1, num_full_chunks),
            lambda ratio: is_outlier(ratio, limit),
        )
    )
    outlier_tail_bytes = F.when(
        is_outlier(
            F.get("chunk_ratios", num_full_chunks),
            _interpolate_limit(rules.bands, side, tail_bytes),
        ),
        tail_bytes,
    ).otherwise(0)
    return (
        num_outlier_chunks.cast("long") * rules.chunk_bytes + outlier_tail_bytes
    ) / F.greatest("n_bytes", F.lit(1))
