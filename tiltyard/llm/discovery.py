"""Length-aware false discovery rate (FDR) control for the randomness tests.

Passing the tests is weak evidence for a short string, since ordinary identifiers can pass too. Candidates are therefore
stratified by encoding and length, and the same tests are run on decoys with each stratum's encoding and minimum length.
A candidate's empirical p-value is ``(1 + decoys scoring at least as high) / (1 + decoys)``, which is valid for any
number of decoys (Phipson and Smyth, 2010). The Benjamini-Hochberg procedure then sets a score threshold per stratum.
The target FDR is split equally across strata, so it also bounds the FDR of their combined discoveries.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tiltyard.llm.arrays import sizes_to_offsets
from tiltyard.llm.decoys import DecoyMarkovChain
from tiltyard.llm.randomness import run_randomness_tests, infer_encoding

# Standard significance level for randomness tests, as in NIST SP 800-22: 1% of truly random keys fail.
SIGNIFICANCE = 0.01
STRATUM_MIN_LENGTHS = (16, 20, 24, 32, 40, 64, 128)
FAILED_SCORE = -1
DECOYS_PER_BLOCK = 1 << 12


class Stratum(NamedTuple):
    encoding: str
    length: int

    @classmethod
    def of(cls, string: str) -> "Stratum":
        return cls(
            infer_encoding(string),
            max(length for length in STRATUM_MIN_LENGTHS if length <= len(string)),
        )


class RandomnessScorer:
    """Scores randomness relative to a corpus's ordinary text, modelled by the summed results of ``count_transitions``."""

    def __init__(self, transition_counts: np.ndarray):
        self._step_counts = transition_counts
        self._chains = {}

    def chain(self, encoding: str) -> DecoyMarkovChain:
        if encoding not in self._chains:
            self._chains[encoding] = DecoyMarkovChain(self._step_counts, encoding)
        return self._chains[encoding]

    def grades(self, strings: pa.Array, encoding: str) -> np.ndarray:
        """Score each string as ``floor(10 * log10(p_value / SIGNIFICANCE))``, or ``FAILED_SCORE`` if it fails."""
        p_value_ratio = np.maximum(
            run_randomness_tests(strings, encoding, self.chain(encoding).chances)
            / SIGNIFICANCE,
            0.1,
        )
        return np.maximum(np.floor(10 * np.log10(p_value_ratio)), FAILED_SCORE).astype(
            np.int64
        )

    def graded(self, strings: set[str]) -> Iterator[tuple[str, Stratum, int]]:
        """Yield each string with its stratum and score."""
        by_stratum = defaultdict(list)
        for string in strings:
            by_stratum[Stratum.of(string)].append(string)
        for stratum, stratum_strings in by_stratum.items():
            for string, score in zip(
                stratum_strings,
                self.grades(pa.array(stratum_strings), stratum.encoding).tolist(),
            ):
                yield string, stratum, score


def compute_score_thresholds(
    spark: SparkSession,
    candidate_counts: Mapping[Stratum, Counter],
    grader: RandomnessScorer,
    false_discovery_rate: float,
) -> dict[Stratum, float]:
    """Return the minimum score classified as random in each stratum, given the distinct candidate count per score."""
    stratum_fdr = false_discovery_rate / max(len(candidate_counts), 1)
    strata = [
        stratum
        for stratum, counts in candidate_counts.items()
        if counts.total() > counts[FAILED_SCORE]
    ]
    decoy_counts = {stratum: Counter() for stratum in strata}
    if strata:
        first_blocks = sizes_to_offsets(
            [
                num_decoy_blocks(candidate_counts[stratum], stratum_fdr)
                for stratum in strata
            ]
        )
        score_blocks = partial(_score_decoys, grader, strata, first_blocks)
        score_counts_df = spark.range(int(first_blocks[-1])).mapInArrow(
            score_blocks, "stratum long, grade long, count long"
        )
        for stratum_index, score, count in (
            score_counts_df.groupBy("stratum", "grade").sum("count").collect()
        ):
            decoy_counts[strata[stratum_index]][score] = count
    return {
        stratum: find_fdr_threshold(
            candidate_counts[stratum], decoy_counts[stratum], stratum_fdr
        )
        for stratum in strata
    }


def num_decoy_blocks(candidate_counts: Counter, fdr: float) -> int:
    """Return the number of decoy blocks needed to resolve p-values down to a tenth of the largest acceptable one.

    The decoy count is capped at one million plus 20 per candidate, then rounded up to whole blocks.
    """
    required_decoys = (
        10
        * candidate_counts.total()
        / (fdr * (candidate_counts.total() - candidate_counts[FAILED_SCORE]))
    )
    return math.ceil(
        min(required_decoys, 1_000_000 + 20 * candidate_counts.total())
        / DECOYS_PER_BLOCK
    )


def find_fdr_threshold(
    candidate_counts: Counter, decoy_counts: Counter, fdr: float
) -> float:
    """Return the lowest passing score whose p-value is at most ``fdr`` times the fraction of candidates at or above it."""

    def count_at_least(counts: Counter, threshold: int) -> int:
        return sum(count for score, count in counts.items() if score >= threshold)

    def controls_fdr(threshold: int) -> bool:
        p_value = (1 + count_at_least(decoy_counts, threshold)) / (
            1 + decoy_counts.total()
        )
        return (
            threshold != FAILED_SCORE
            and p_value
            <= fdr
            * count_at_least(candidate_counts, threshold)
            / candidate_counts.total()
        )

    return min(filter(controls_fdr, candidate_counts), default=math.inf)


def _score_decoys(
    grader: RandomnessScorer,
    strata: Sequence[Stratum],
    first_blocks: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_id in (
        block_id for batch in batches for block_id in batch["id"].to_pylist()
    ):
        stratum_index = np.searchsorted(first_blocks, block_id, "right") - 1
        encoding, length = strata[stratum_index]
        decoys = grader.chain(encoding).draw(
            DECOYS_PER_BLOCK, length, seed=block_id - first_blocks[stratum_index]
        )
        scores, counts = np.unique(grader.grades(decoys, encoding), return_counts=True)
        yield pa.record_batch(
            {
                "stratum": np.full(len(scores), stratum_index),
                "grade": scores,
                "count": counts,
            }
        )
