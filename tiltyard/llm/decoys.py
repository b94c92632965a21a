"""Generate decoy strings that resemble a corpus's ordinary identifiers, for any count, encoding and length.

Decoys are sampled from a character-level Markov chain over the alphabet of secret keys. Transitions are counted in the
short words and numbers of the whole corpus and mixed equally with an English letter prior, since identifiers are often
English even when the text is not. At each word boundary, a decoy continues like an identifier: with a capital letter,
a digit or a separator.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiltyard.llm.arrays import to_binary_array, flat_bytes, expand_counts
from tiltyard.llm.randomness import ALPHABETS, LETTERS

CHARACTERS = ALPHABETS["mixed base64"]
NUM_STATES = len(CHARACTERS) + 1
_GAP_STATE = len(CHARACTERS)
_BYTE_TO_STATE = bytes(CHARACTERS.find(chr(byte)) % NUM_STATES for byte in range(256))
# Identifiers are less regular than words, so this fraction of their transitions is modelled as uniform noise.
_IRREGULARITY = 0.03
# Some identifiers are mostly acronyms and version numbers, so each decoy samples its own noise rate up to this limit.
_MAX_IRREGULARITY = 0.2
_RESOLUTION = 1 << 12


def count_transitions(texts: pa.Array, max_word_length: int) -> np.ndarray:
    """Return the state transition counts as a flattened matrix.

    Words longer than ``max_word_length`` may be secret keys, so they are treated as gaps.
    """
    data, _ = flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    states = np.frombuffer(
        bytearray(b" " + data.tobytes()).translate(_BYTE_TO_STATE), np.uint8
    )
    gaps = np.flatnonzero(states == _GAP_STATE)
    long_words = np.flatnonzero(np.diff(gaps) > max_word_length + 1)
    word_indices, char_offsets = expand_counts(gaps[long_words + 1] - gaps[long_words])
    states[gaps[long_words[word_indices]] + char_offsets] = _GAP_STATE
    return np.bincount(
        states[:-1] * np.uint16(NUM_STATES) + states[1:], minlength=NUM_STATES**2
    )


class DecoyMarkovChain:
    """A Markov chain for one encoding, built from the summed results of ``count_transitions``.

    ``chances`` holds the transition probabilities.
    """

    def __init__(self, transition_counts: np.ndarray, encoding: str):
        alphabet = ALPHABETS[encoding]
        transitions = (
            transition_counts.reshape(NUM_STATES, NUM_STATES)
            + NUM_STATES * _prior_transitions()
        )
        transitions[_GAP_STATE, _GAP_STATE] = 0
        transitions = (_normalize_weights(transitions) + _prior_transitions()) / 2
        start_probs = transitions[_GAP_STATE, :_GAP_STATE]
        boundary_probs = (
            0.7 * start_probs @ _mapping_matrix(CHARACTERS, str.upper)
            + 0.2 * start_probs
            + 0.1 * _uniform_distribution(str.isdigit)
        )
        if not alphabet.isalnum():
            boundary_probs = (
                boundary_probs
                + _uniform_distribution(
                    lambda char: char in alphabet and not char.isalnum()
                )
            ) / 2
        gapless_transitions = (
            transitions[:, :_GAP_STATE] + transitions[:, _GAP_STATE:] * boundary_probs
        )

        alphabet_transitions = gapless_transitions @ _mapping_matrix(
            alphabet, lambda char: char if char in alphabet else char.swapcase()
        )
        base_probs = _normalize_weights(
            alphabet_transitions[
                [
                    *map(
                        CHARACTERS.index,
                        alphabet.lower() if alphabet.isupper() else alphabet,
                    ),
                    _GAP_STATE,
                ]
            ]
        )
        self.chances = (1 - _IRREGULARITY) * base_probs[:-1] + _IRREGULARITY / len(
            alphabet
        )
        quantiles = (np.arange(_RESOLUTION) + 0.5) / _RESOLUTION
        self._next = np.array(
            [np.searchsorted(cdf, quantiles) for cdf in base_probs.cumsum(axis=1)],
            np.uint8,
        )
        self._alphabet = np.frombuffer(alphabet.encode(), np.uint8)

    def draw(self, count: int, length: int, seed: int) -> pa.BinaryArray:
        """Sample ``count`` decoys of the given length. The result is deterministic for a given seed."""
        rng = np.random.default_rng([seed, length])
        states = [np.full(count, len(self._alphabet), np.uint8)]
        noise_rates = _MAX_IRREGULARITY * rng.random(count)
        for _ in range(length):
            draws = rng.integers(_RESOLUTION, size=count)
            is_noise = rng.random(count) < noise_rates
            states.append(
                np.where(
                    is_noise, draws % len(self._alphabet), self._next[states[-1], draws]
                )
            )
        return to_binary_array(
            self._alphabet[np.column_stack(states[1:])].ravel(),
            length * np.arange(count + 1),
        )


def _prior_transitions() -> np.ndarray:
    """Return the prior transition matrix.

    It models words of about five letters, with letter frequency decaying by rank, plus some acronyms and short numbers.
    """
    letter_probs = _normalize_weights(
        np.array(
            [
                0.86 ** LETTERS.index(char) if char in LETTERS else 0
                for char in CHARACTERS
            ]
        )
    )
    transitions = np.tile(np.append(0.8 * letter_probs, 0.2), (NUM_STATES, 1))
    transitions[np.flatnonzero(_uniform_distribution(str.isupper)), :_GAP_STATE] = (
        0.6 * letter_probs + 0.2 * letter_probs @ _mapping_matrix(CHARACTERS, str.upper)
    )
    transitions[np.flatnonzero(_uniform_distribution(str.isdigit))] = np.append(
        0.5 * _uniform_distribution(str.isdigit), 0.5
    )
    return transitions


def _uniform_distribution(predicate: Callable[[str], bool]) -> np.ndarray:
    return _normalize_weights(np.array(list(map(predicate, CHARACTERS))))


def _mapping_matrix(targets: str, convert: Callable[[str], str]) -> np.ndarray:
    return np.array(
        [[convert(char) == target for target in targets] for char in CHARACTERS]
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
