"""A small convolutional text classifier in NumPy (Kim, 2014) over hashed embeddings (Svenstrup et al., 2017).

There is no vocabulary. Each word vector is the sum of six rows of one embedding table: two indexed by hashes of the
word, and four by hashes of its first four to seven bytes. Inflections therefore share parameters, and a word whose
hash collides with that of an offensive word shares only a sixth of its vector.

Filters over one, two and three words are max-pooled over the whole text, so a short passage can determine the score
regardless of text length. Words are hashed into 16 *pools* and unigram filters take a maximum in each, so that
several offensive words outweigh a single isolated one. A logistic layer outputs the score.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tiltyard.llm.arrays import factorize, scramble
from tiltyard.llm.words import Words

WIDTHS = (1, 2, 3)
REACH = max(WIDTHS)
FILTERS_PER_WIDTH = 16
DIMENSIONS = 16
TABLE_BITS = 19
PREFIX_BYTES = (4, 5, 6, 7)
NOISE_TOLERANCE = 0.2
POOLS = 16
PADDING = -1
_WINDOWS_PER_STEP = 1 << 12
_WINDOWS_PER_GRADIENT = 1 << 16


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index among the distinct words, and a column of six feature hashes per distinct word."""
    word_ids = factorize(words.hashes)
    representatives = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    hashes = words.hashes[representatives]
    first_bytes = words.first_bytes[representatives]
    prefixes = [
        (first_bytes << np.uint64(64 - 8 * size)) | np.uint64(size)
        for size in PREFIX_BYTES
    ]
    return word_ids, np.stack([hashes, *map(scramble, [hashes, *prefixes])])


def embedding_indices(features: np.ndarray) -> np.ndarray:
    """Map each feature hash to a row of the embedding table."""
    return (features >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class TextCnn:
    """The model parameters. They take 32 MB regardless of the training data."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "TextCnn":
        """Initialize random embeddings and filters, with a strong bias against class 1 and low wide-filter weights."""
        mask = _filter_mask()
        embeddings = rng.standard_normal((1 << TABLE_BITS, DIMENSIONS), np.float32)
        embeddings *= 0.003
        filters = rng.normal(0, 0.2, mask.shape) * mask
        weights = np.where(np.repeat(WIDTHS, FILTERS_PER_WIDTH) == 1, 0.3, 0.05)
        return cls(
            embeddings,
            *map(np.float32, (filters, np.zeros(len(filters)), weights, [-9])),
        )

    @classmethod
    def from_bytes(cls, archive: bytes) -> "TextCnn":
        """Deserialize a model written by ``to_bytes``."""
        return cls(
            **{
                name: values.astype(np.float32)
                for name, values in np.load(io.BytesIO(archive)).items()
            }
        )

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive, with the embeddings in half precision."""
        np.savez(
            archive := io.BytesIO(),
            **vars(self) | {"embeddings": self.embeddings.astype(np.float16)},
        )
        return archive.getvalue()

    def scores(self, words: Words) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        word_ids, features = word_features(words)
        embedding_ids = embedding_indices(features)
        vectors, (windows, pool_ids) = self._vectors(embedding_ids), _build_windows(
            embedding_ids, word_ids, words.offsets
        )
        pooled = self._empty_pools(words.offsets)
        for start in range(0, len(pool_ids), _WINDOWS_PER_STEP):
            chunk = slice(start, start + _WINDOWS_PER_STEP)
            _pool(
                self.filters @ _embed_windows(vectors, windows[chunk]).T,
                pool_ids[chunk],
                pooled,
            )
        return self._output(pooled)[1]

    def gradients(
        self,
        embedding_ids: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the gradients of the mean loss with respect to the word vectors and the non-embedding parameters.

        ``offsets`` delimits the texts in ``word_ids``, whose values are column indices into ``embedding_ids`` or
        ``PADDING``. The loss is generalized cross entropy (Zhang and Sabuncu, 2018), which down-weights mislabeled
        texts.
        """
        vectors, (windows, pool_ids) = self._vectors(embedding_ids), _build_windows(
            embedding_ids, word_ids, offsets
        )
        if len(pool_ids) > _WINDOWS_PER_GRADIENT:
            candidates = np.concatenate(
                list(self._contenders(vectors, windows, pool_ids, offsets))
            )
            windows = windows[candidates]
            pool_ids = pool_ids[candidates]
        inputs = _embed_windows(vectors, windows)
        pooled = self._empty_pools(offsets)
        _pool(responses := self.filters @ inputs.T, pool_ids, pooled)
        hidden, probabilities = self._output(pooled)

        sample_weights = (
            np.where(labels, probabilities, 1 - probabilities) ** NOISE_TOLERANCE
        )
        grad_logits = (sample_weights * (probabilities - labels) / len(labels)).astype(
            np.float32
        )
        filter_ids, argmax_windows = _max_pool_indices(
            responses,
            pool_ids,
            np.where(hidden.reshape(pooled.shape) > 0, pooled, np.nan),
        )
        active_windows, inverse = np.unique(argmax_windows, return_inverse=True)
        grad_responses = np.zeros((len(self.filters), len(active_windows)), np.float32)
        grad_responses[filter_ids, inverse] = (
            self.weights[filter_ids] * grad_logits[pool_ids[argmax_windows] // POOLS]
        )
        grad_vectors = np.zeros(vectors.size, np.float32)
        flat_indices = windows[active_windows, :, None] * DIMENSIONS + np.arange(
            DIMENSIONS
        )
        np.add.at(
            grad_vectors,
            flat_indices.ravel(),
            (grad_responses.T @ self.filters).ravel(),
        )
        return grad_vectors.reshape(vectors.shape)[:PADDING], {
            "filters": grad_responses @ inputs[active_windows] * _filter_mask(),
            "filter_biases": grad_responses.sum(axis=1),
            "weights": grad_logits @ hidden.sum(axis=1),
            "bias": grad_logits.sum(keepdims=True),
        }

    def _contenders(
        self,
        vectors: np.ndarray,
        windows: np.ndarray,
        pool_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the indices of the argmax windows in each fixed-size chunk. No other window can receive a gradient."""
        for start in range(0, len(pool_ids), _WINDOWS_PER_GRADIENT):
            chunk = slice(start, start + _WINDOWS_PER_GRADIENT)
            pooled = self._empty_pools(offsets)
            _pool(
                responses := self.filters @ _embed_windows(vectors, windows[chunk]).T,
                pool_ids[chunk],
                pooled,
            )
            yield start + np.unique(
                _max_pool_indices(responses, pool_ids[chunk], pooled)[1]
            )

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Return the summed embedding for each column of ``embedding_ids``, followed by a zero padding vector."""
        vectors = np.zeros((embedding_ids.shape[1] + 1, DIMENSIONS), np.float32)
        for feature_ids in embedding_ids:
            vectors[:PADDING] += self.embeddings.take(feature_ids, axis=0)
        return vectors

    def _empty_pools(self, offsets: np.ndarray) -> np.ndarray:
        return np.full(
            (POOLS * (len(offsets) - 1), len(self.filters)), -np.inf, np.float32
        )

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the activations, shaped (text, pool, filter), and the scores. Wide filters keep only their max pool."""
        hidden = np.maximum(pooled + self.filter_biases, 0).reshape(
            -1, POOLS, len(self.filters)
        )
        wide_hidden = hidden[:, :, FILTERS_PER_WIDTH:]
        wide_hidden *= np.arange(POOLS)[:, None] == wide_hidden.argmax(
            axis=1, keepdims=True
        )
        return hidden, np.exp(
            -np.logaddexp(
                0, -(hidden.sum(axis=1, dtype=np.float64) @ self.weights + self.bias)
            )
        )


def _build_windows(
    embedding_ids: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word ids and pool id, sorted by pool. Padding stops windows from spanning two texts."""
    padded = np.insert(word_ids, np.repeat(offsets, REACH - 1), PADDING)
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + REACH - 1)
    pool_ids = (
        POOLS * text_ids
        + np.append(embedding_ids[0] % POOLS, 0)[padded[: len(text_ids)]]
    )
    order = np.argsort(
        pool_ids.astype(np.min_scalar_type(POOLS * len(offsets))), kind="stable"
    )
    return (
        np.column_stack([padded[order + shift] for shift in range(REACH)]),
        pool_ids[order],
    )


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return vectors.take(windows, axis=0).reshape(len(windows), REACH * DIMENSIONS)


def _pool(responses: np.ndarray, pool_ids: np.ndarray, pooled: np.ndarray) -> None:
    """Update ``pooled`` in place with the running maximum of each filter's responses per pool."""
    pool_starts = np.flatnonzero(np.diff(pool_ids, prepend=-1))
    pooled[pool_ids[pool_starts]] = np.maximum(
        pooled[pool_ids[pool_starts]],
        np.maximum.reduceat(responses, pool_starts, axis=1).T,
    )


def _max_pool_indices(
    responses: np.ndarray, pool_ids: np.ndarray, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter index and the first argmax window index for each non-NaN pooled value."""
    filter_ids, window_ids = np.divmod(
        np.flatnonzero(responses == pooled.T.take(pool_ids, axis=1)), len(pool_ids)
    )
    is_first = np.diff(filter_ids * len(pooled) + pool_ids[window_ids], prepend=-1) != 0
    return filter_ids[is_first], window_ids[is_first]


def _filter_mask() -> np.ndarray:
    return (
        np.arange(REACH * DIMENSIONS)
        < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )
