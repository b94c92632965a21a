"""Train the CNN text classifier from random initialization using backpropagation.

Max pooling routes the gradient to one window per filter, so in a long text it would rarely reach the few words that
determine the label, and the model would memorize rare words instead. Training therefore uses curriculum learning.
Positive examples (class 1) start with most words masked, except the words and n-grams that a G-test associates with
that class, and are fully unmasked by the end. Negative examples (class 0) are never masked, and hard negatives that
contain such words are oversampled. The G-test only drives the curriculum: it sets no parameters and removes no words
from the vocabulary.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np

from tiltyard.llm.arrays import factorize, sizes_to_offsets, scramble
from tiltyard.llm.text_cnn import (
    DIMENSIONS,
    PADDING,
    WIDTHS,
    TextCnn,
    embedding_indices,
    word_features,
)
from tiltyard.llm.words import Words

EPOCHS = 4
MIN_STEPS = 300
# Number of negatives, positives and hard negatives in each batch.
_BATCH_SIZES = (7, 5, 4)
_EMBEDDING_LEARNING_RATE = 0.05
_LEARNING_RATES = {
    "filters": 0.003,
    "filter_biases": 0.003,
    "weights": 0.0003,
    "bias": 0.003,
}
# Roughly the G statistic expected to occur once by chance among the millions of n-grams in a sample.
_EVIDENCE_SATURATION = 30
# Hashes are counted in this many partitions to bound the memory used for sorting.
_NUM_COUNT_PARTITIONS = 8
_PHRASE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def train(texts: Iterable[Words], labels: Iterable[int]) -> TextCnn:
    """Fit a model to individual texts labelled 0 or 1. If either class is missing, return a constant-score model."""
    rng = np.random.default_rng(0)
    deduplicated = {
        (_near_duplicate_key(text), label): text for text, label in zip(texts, labels)
    }
    labels = np.array([label for _, label in deduplicated])
    if len(set(labels)) < 2:
        model = TextCnn.untrained(rng)
        model.weights[:], model.bias[:] = 0, 4 if labels.any() else -4
        return model

    offsets = sizes_to_offsets([len(text.hashes) for text in deduplicated.values()])
    word_ids, features = word_features(
        _concat_texts([deduplicated.pop(key) for key in list(deduplicated)])
    )
    word_ids = word_ids.astype(np.int32)
    embedding_rows = embedding_indices(features)
    evidence = _compute_word_evidence(word_ids, features, offsets, labels)
    model = TextCnn.untrained(rng)
    spans = list(map(slice, offsets, offsets[1:]))
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    hardness = np.array([evidence[spans[i]].max(initial=0) for i in negatives])
    sample_pools = (
        negatives,
        positives,
        negatives[hardness >= min(hardness.max(), _EVIDENCE_SATURATION)],
    )
    mean_sq_grads = {}
    n_steps = max(math.ceil(EPOCHS * len(labels) / sum(_BATCH_SIZES)), MIN_STEPS)
    for progress in (step / n_steps for step in range(n_steps)):
        batch = np.concatenate(list(map(rng.choice, sample_pools, _BATCH_SIZES)))
        batch_texts = [
            (
                _mask_words(word_ids[spans[i]], evidence[spans[i]], progress, rng)
                if labels[i]
                else word_ids[spans[i]]
            )
            for i in batch
        ]
        _gradient_step(
            model,
            embedding_rows,
            batch_texts,
            labels[batch],
            mean_sq_grads,
            pace=1 - progress,
        )
    return model


def _gradient_step(
    model: TextCnn,
    embedding_rows: np.ndarray,
    texts: list[np.ndarray],
    labels: np.ndarray,
    mean_sq_grads: dict,
    pace: float,
) -> None:
    """Run one optimizer step, scaling the learning rates by ``pace``.

    Embeddings use plain SGD so that small errors produce small updates. All other parameters use RMSProp.
    """
    unique_ids, inverse = np.unique(
        np.concatenate([[PADDING], *texts]), return_inverse=True
    )
    embedding_rows = embedding_rows[:, unique_ids[1:]]
    word_grads, param_grads = model.gradients(
        embedding_rows, inverse[1:] - 1, sizes_to_offsets(list(map(len, texts))), labels
    )
    nonzero = np.flatnonzero(word_grads.any(axis=1))
    for feature_rows in embedding_rows[:, nonzero]:
        flat_indices = feature_rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(
            model.embeddings.ravel(),
            flat_indices.ravel(),
            pace * _EMBEDDING_LEARNING_RATE * word_grads[nonzero].ravel(),
        )
    for name, grad in param_grads.items():
        mean_sq_grads[name] = 0.99 * mean_sq_grads.get(name, grad**2) + 0.01 * grad**2
        getattr(model, name)[...] -= (
            pace * _LEARNING_RATES[name] * grad / (np.sqrt(mean_sq_grads[name]) + 1e-6)
        )


def _mask_words(
    word_ids: np.ndarray,
    evidence: np.ndarray,
    progress: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Randomly mask words, collapsing each masked run to one padding token. The most predictive words are always kept."""
    relative_evidence = evidence / np.clip(
        evidence.max(initial=0), 1, _EVIDENCE_SATURATION
    )
    keep_mask = rng.random(len(word_ids)) < np.maximum(
        relative_evidence**4, progress**8
    )
    return np.where(keep_mask, word_ids, PADDING)[keep_mask | np.roll(keep_mask, 1)]


def _compute_word_evidence(
    word_ids: np.ndarray, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each word's maximum class 1 G statistic over its feature hashes and the n-grams that contain it.

    An n-gram only counts if it scores higher than every word in it.
    """
    text_ids = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(offsets))
    evidence = np.zeros(len(word_ids), np.float32)
    for hashes in features[1:]:
        np.maximum(
            evidence, _g_statistic(hashes[word_ids], text_ids, labels), out=evidence
        )
    ngram_hashes = word_ids.astype(np.uint64)
    for width in WIDTHS[1:]:
        ngram_hashes = ngram_hashes[:-1]
        ngram_hashes *= _PHRASE_MULTIPLIER
        ngram_hashes += word_ids[width - 1 :].view(np.uint32)
        ngram_evidence = _g_statistic(
            ngram_hashes, text_ids[: len(ngram_hashes)], labels
        )
        evidence_views = [
            evidence[shift : shift + len(ngram_evidence)] for shift in range(width)
        ]
        ngram_evidence *= ngram_evidence > np.maximum.reduce(evidence_views)
        for view in evidence_views:
            np.maximum(view, ngram_evidence, out=view)
    return evidence


def _g_statistic(
    hashes: np.ndarray, text_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """For each occurrence, return the one-sided G statistic for class 1 among the texts that contain its hash."""
    partition_ids = hashes.astype(np.uint8) % _NUM_COUNT_PARTITIONS
    partition_counts = []
    result = np.zeros(len(hashes), np.float32)
    for partition in range(_NUM_COUNT_PARTITIONS):
        codes = factorize(hashes[partition_ids == partition])
        pair_keys = np.sort(codes * len(labels) + text_ids[partition_ids == partition])
        pair_codes, pair_text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) != 0], len(labels)
        )
        partition_counts.append(
            [
                np.int32(array)
                for array in (
                    codes,
                    np.bincount(pair_codes),
                    np.bincount(pair_codes, labels[pair_text_ids]),
                )
            ]
        )
    base_rate = (sum(positive.sum() for *_, positive in partition_counts) + 1) / (
        sum(total.sum() for _, total, _ in partition_counts) + 2
    )
    for partition, (codes, total, positive) in enumerate(partition_counts):
        expected_positive = total * base_rate
        cells = (
            (positive, expected_positive),
            (total - positive, total - expected_positive),
        )
        statistic = sum(
            2 * observed * np.log(np.maximum(observed, 1) / expected)
            for observed, expected in cells
        )
        result[partition_ids == partition] = np.float32(
            statistic * (positive > expected_positive)
        )[codes]
    return result


def _concat_texts(texts: Sequence[Words]) -> Words:
    hashes = [text.hashes for text in texts]
    first_bytes = [text.first_bytes for text in texts]
    return Words(
        np.concatenate(hashes),
        np.concatenate(first_bytes),
        sizes_to_offsets(list(map(len, hashes))),
    )


def _near_duplicate_key(text: Words) -> int:
    """Return the MinHash of the text's word trigrams.

    Near-duplicates usually share this key. Keeping them would inflate the evidence for their rare words.
    """
    hashes = np.pad(text.hashes, 2)
    return int(
        scramble(scramble(scramble(hashes[:-2]) + hashes[1:-1]) + hashes[2:]).min()
    )
