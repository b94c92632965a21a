"""Test that per-word encoding produces the same token IDs as encoding the full text with `tokenizers`."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tiltyard.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tiltyard.llm.tokenizer import SharedTokenizer, tokenizer_path

END_ID = 7
# Synthetic fragments covering casing, Unicode normalization, whitespace, special tokens and invalid UTF-8.
WORDS = [
    "word",
    "Word",
    "NASA",
    "a",
    "Élan",
    "E\u0301",
    "\u0301",
    "İstanbul",
    "ΟΔΟΣ",
    "Straße",
    "漢字",
    "\u0958",
    "x9",
]
SEPARATORS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    ".",
    ",",
    "'S",
    "'ll",
    "\0",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
BYTE_FRAGMENTS = [fragment.encode() for fragment in WORDS + SEPARATORS] + [
    b"\xff",
    b"\xc3",
    b"\xed\xa0\x80",
]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_full_text_encoding(spark, name):
    shared_tokenizer = SharedTokenizer(spark, tokenizer_path(name))
    reference_tokenizer = shared_tokenizer.load()

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(BYTE_FRAGMENTS) | st.text(max_size=4).map(str.encode)
            ).map(b"".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = shared_tokenizer.encode(pa.array(texts, pa.binary()), END_ID)
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            expected = reference_tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            assert ids[start:stop].tolist() == [*expected, END_ID]

    assert_matches_reference()
