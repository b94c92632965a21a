import pytest

from tiltyard.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from tiltyard.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def small_tables(supplied_tables):
    return str(supplied_tables / "sf0.001")


@pytest.fixture(scope="session")
def piece_tokenizer():
    return tokenizer_path(PIECE_TOKENIZER)
