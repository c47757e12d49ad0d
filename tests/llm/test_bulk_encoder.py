"""Tests that the compiled encoder produces the same token IDs as the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm.bulk_encoder import BulkEncoder
from cartcast.llm.jobs import BYTE_TOKENIZER
from cartcast.llm.pretokens import has_post_unicode_3_2_chars
from cartcast.llm.vocabulary import get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def assert_same_ids():
    path = get_tokenizer_path(BYTE_TOKENIZER)
    encoder = BulkEncoder.load(path)
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            row.tolist() for row in encoder.encode_texts(pa.array(texts))
        ] == expected

    return assert_matches_reference


def test_edge_cases_and_long_character_runs_match_reference(assert_same_ids):
    runs = [char * count for char in " a\n7" for count in (100_000, 100_001)]
    assert_same_ids([*EDGE_CASE_TEXTS[1:], *runs])


def test_all_fast_path_characters_match_reference(assert_same_ids):
    all_chars = map(chr, [*range(0xD800), *range(0xE000, 0x110000)])
    fast_path_chars = [
        char for char in all_chars if not has_post_unicode_3_2_chars(char)
    ]
    blocks = (
        fast_path_chars[start : start + 500]
        for start in range(0, len(fast_path_chars), 500)
    )
    assert_same_ids(
        ["".join(f"{char}'s\n\n{char}" for char in block) for block in blocks]
    )


@settings(max_examples=300, deadline=None)
@given(text=st.text(" \n\t\xa0\x85'sdthea.-19éß中") | st.text())
def test_arbitrary_text_matches_reference(assert_same_ids, text):
    assert_same_ids([text])
