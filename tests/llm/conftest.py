"""Shared vocabulary fixtures for the tokenizer tests."""

import pytest

from cartcast.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from cartcast.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(WORD_TOKENIZER))
