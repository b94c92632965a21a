import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tiltyard.llm.word_cache import KEY_BYTES, WordCache

WORDS = st.lists(
    st.sampled_from([b"\0", b"a", b"\x17", b"x" * (KEY_BYTES - 2)]), max_size=4
).map(b"".join)


def doubled(words):
    return pa.array([2 * word[1:] for word in words.to_pylist()], pa.binary())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(WORDS, max_size=8), max_size=8), st.sampled_from([1, 5, 1_000])
)
def test_results_are_independent_of_cache_state(batches, capacity):
    cache = WordCache(doubled, capacity)
    for words in (pa.array(words, pa.binary()) for words in batches):
        assert cache(words) == doubled(words)


def test_caches_short_words_and_recomputes_long_words():
    cache_misses, long_word = [], b"x" * KEY_BYTES
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or doubled(words),
        capacity=1_000,
    )
    for words in ([b"one", long_word], [b"two", b"one", long_word], [b"two"]):
        cache(pa.array(words))
    assert cache_misses == [b"one", long_word, b"two", long_word]
