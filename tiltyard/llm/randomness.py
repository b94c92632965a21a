"""Statistical tests of whether strings were drawn uniformly at random from their encoding's alphabet.

The chi-squared, runs and serial correlation tests detect any kind of structure, but need long strings. The chi-squared
and serial correlation tests therefore also have directional variants with one degree of freedom, which target the way
natural text deviates from randomness.

Each test takes the concatenated symbols of many strings plus the string offsets, and returns one p-value per string.
"""

import math
from string import digits

import numpy as np
import pyarrow as pa

from tiltyard.llm.arrays import flat_bytes

# Letters ordered by frequency in English identifiers, so that words concentrate in a few chi-squared bins.
LETTERS = "etaoinsrlcdumphfgbywvkxjqz"
_UPPER = LETTERS.upper()
_ALPHANUMERIC = LETTERS + digits + _UPPER

# Encodings used for secret keys, smallest alphabet first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": LETTERS + digits,
    "upper base36": _UPPER + digits,
    "letters": LETTERS + _UPPER,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed base64": _ALPHANUMERIC + "+/-_",
}
DIRECTED_SHARE = 0.8
_EXPECTED_PER_CELL = 3


def infer_encoding(string: str) -> str:
    """Return the encoding with the smallest alphabet that contains all of the string's characters."""
    chars = set(string)
    return next(
        name for name, alphabet in ALPHABETS.items() if chars.issubset(alphabet)
    )


def run_randomness_tests(
    strings: pa.Array, encoding: str, ordinary: np.ndarray
) -> np.ndarray:
    """Return a combined p-value per string: roughly uniform for random strings and near zero otherwise.

    ``ordinary`` holds the symbol-to-symbol transition probabilities of natural text. The omnibus tests are combined
    using Fisher's method, then combined with the directional test using a weighted Bonferroni correction.
    """
    alphabet, (data, offsets) = ALPHABETS[encoding].encode(), flat_bytes(strings)
    symbols, ascii_ranks = (
        _positions(data, order) for order in (alphabet, bytes(sorted(alphabet)))
    )
    p_value_product = uniformity(symbols, offsets, len(alphabet)) * runs(
        ascii_ranks, offsets, len(alphabet)
    )
    p_value_product *= serial_correlation(ascii_ranks, offsets)
    half_statistic = -np.log(np.maximum(p_value_product, np.finfo(float).tiny))
    fisher_p_values = p_value_product * (1 + half_statistic + half_statistic**2 / 2)
    return np.minimum(
        fisher_p_values / (1 - DIRECTED_SHARE),
        directed(symbols, offsets, ordinary) / DIRECTED_SHARE,
    ).clip(max=1)


def uniformity(symbols: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Run a chi-squared test for uniform symbol frequencies. For short strings, adjacent alphabet symbols share a bin."""
    lengths = np.diff(offsets)
    num_bins = np.clip(lengths // _EXPECTED_PER_CELL, 2, size)
    repeated_num_bins = np.repeat(num_bins, lengths)
    bin_index = symbols * repeated_num_bins // size
    global_bin_index = np.repeat(np.cumsum(num_bins) - num_bins, lengths) + bin_index
    bin_width = np.ceil((bin_index + 1) * size / repeated_num_bins) - np.ceil(
        bin_index * size / repeated_num_bins
    )
    # Each symbol contributes its bin's count, so each bin contributes its count squared.
    statistic = (
        size
        / lengths
        * np.add.reduceat(
            np.bincount(global_bin_index)[global_bin_index] / bin_width, offsets[:-1]
        )
        - lengths
    )
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (num_bins - 1))
    return _normal_survival_function(
        (np.cbrt(np.maximum(statistic, 0) / (num_bins - 1)) - 1 + variance)
        / np.sqrt(variance)
    )


def runs(symbols: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Run a two-sided runs test that transitions between the two halves of the alphabet occur with probability 0.5."""
    num_pairs = np.diff(offsets) - 1
    is_lower_half = 2 * symbols < size
    num_transitions = _sum_adjacent_pairs(
        is_lower_half[1:] != is_lower_half[:-1], offsets
    )
    return 2 * _normal_survival_function(
        np.abs(2 * num_transitions - num_pairs) / np.sqrt(num_pairs)
    )


def serial_correlation(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run a two-sided test for lag-1 autocorrelation between symbols."""
    lengths = np.diff(offsets)
    deviations = symbols - np.repeat(
        np.add.reduceat(symbols, offsets[:-1]) / lengths, lengths
    )
    sum_of_squares = np.add.reduceat(deviations**2, offsets[:-1])
    sum_of_products = _sum_adjacent_pairs(deviations[1:] * deviations[:-1], offsets)
    correlation = np.divide(
        sum_of_products,
        sum_of_squares,
        out=np.full(len(lengths), np.inf),
        where=sum_of_squares > 0,
    )
    return 2 * _normal_survival_function(
        np.abs(correlation + 1 / lengths) * np.sqrt(lengths)
    )


def directed(
    symbols: np.ndarray, offsets: np.ndarray, ordinary: np.ndarray
) -> np.ndarray:
    """Run a one-sided test for bias towards the unigrams and bigrams that are common in natural text.

    The log probabilities decompose into unigram and bigram scores. After standardization, the unigram sum is the square
    root of the chi-squared statistic for trend, and the bigram sum is a serial correlation. For random strings the two
    are uncorrelated, so their variances add.
    """
    scores = np.log(ordinary) - np.log(ordinary).mean()
    row_means = scores.mean(axis=1)
    col_means = scores.mean(axis=0)
    unigram_scores = row_means + col_means
    bigram_scores = scores - row_means[:, None] - col_means
    lengths = np.diff(offsets)
    trend = np.add.reduceat(unigram_scores[symbols], offsets[:-1])
    correlation = _sum_adjacent_pairs(bigram_scores[symbols[:-1], symbols[1:]], offsets)
    return _normal_survival_function(
        (trend + correlation)
        / np.sqrt(lengths * unigram_scores.var() + (lengths - 1) * bigram_scores.var())
    )


def _positions(data: np.ndarray, alphabet: bytes) -> np.ndarray:
    return np.array([alphabet.find(byte) for byte in range(256)])[data]


def _sum_adjacent_pairs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of adjacent symbol pairs per string, excluding pairs that cross a string boundary."""
    values = np.append(values, 0.0)
    values[offsets[1:] - 1] = 0
    return np.add.reduceat(values, offsets[:-1])


def _normal_survival_function(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (z / math.sqrt(2)).tolist()), float, len(z)) / 2
