"""Tests for BPE encoding, decoding and token counts against the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm.bpe_codec import SpeculativeEncoder, decode, encode
from cartcast.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    document_token_counts,
)
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.token_counts import count_tokens
from cartcast.llm.vocabulary import Vocabulary, get_tokenizer_path
from cartcast.operators.reshape import report
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    add_extra_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

REFERENCE_BYTE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
REFERENCE_WORD_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
TEXTS_STRATEGY = st.lists(
    st.text() | st.text("aeths' \n-0Σ\u0301"), min_size=1, max_size=8
)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "x"),
    (None, "no id"),
    (9, generate_text(random.Random(0), 500_000)),
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(byte_vocabulary):
    return SpeculativeEncoder(byte_vocabulary)


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_encode_matches_reference_for_arbitrary_text(encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode_texts(pa.array(texts))]
    assert actual == [
        reference_token_ids(REFERENCE_BYTE_TOKENIZER, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_merge_matches_reference_for_arbitrary_text(word_vocabulary, texts):
    word_indices, words = word_vocabulary.pre_tokenizer.split(pa.array(texts))
    tokens = [*word_vocabulary.special_ids[:, None], *word_vocabulary.merge(words)]
    actual = [
        [token for word_index in row for token in tokens[word_index]]
        for row in word_indices
    ]
    assert actual == [
        reference_token_ids(REFERENCE_WORD_TOKENIZER, text) for text in texts
    ]


def test_token_pair_is_compatible_iff_bpe_merge_reproduces_it(encoder, byte_vocabulary):
    rng = np.random.default_rng(0)
    pairs = np.vstack(
        [
            rng.integers(upper_bound, size=(20_000, 2))
            for upper_bound in (600, 5000, 50_256)
        ]
    )
    pairs = np.vstack([pairs, np.arange(50_256).repeat(2).reshape(-1, 2)]).astype(
        np.int32
    )
    token_bytes = byte_vocabulary.spellings.take(pairs.ravel())
    merged = byte_vocabulary.merge(
        RaggedArray(token_bytes.values, token_bytes.offsets[::2])
    )
    expected = [tokens.tolist() == pair for tokens, pair in zip(merged, pairs.tolist())]
    assert (
        encoder.compatible(*pairs.T).tolist() == expected
        and 0.02 < np.mean(expected) < 0.98
    )


def test_only_mispredicted_words_fall_back_to_bpe_merge(
    encoder, byte_vocabulary, monkeypatch
):
    texts = [" the", " tokenization", *generate_text(random.Random(1), 200).split()]
    words = RaggedArray.of_bytes(pa.array(texts))
    merged_words = []
    proposals = zip(texts, encoder.propose(words))
    mispredicted = [
        text
        for text, ids in proposals
        if ids.tolist() != reference_token_ids(REFERENCE_BYTE_TOKENIZER, text)
    ]
    original_merge = Vocabulary.merge

    def spy_merge(vocabulary, fallback_words):
        merged_words.extend(word.tobytes().decode() for word in fallback_words)
        return original_merge(vocabulary, fallback_words)

    monkeypatch.setattr(Vocabulary, "merge", spy_merge)
    encoder.encode_words(words)
    assert merged_words == mispredicted and 0 < len(mispredicted) < len(texts)


def test_round_trip_handles_edge_cases(spark, byte_vocabulary):
    docs_df = add_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "token_ids", "Decoded"
    )
    expected = [
        (
            doc_id,
            text,
            reference_token_ids(REFERENCE_BYTE_TOKENIZER, text),
            text or "",
            "a.b",
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        decode(encode(docs_df, byte_vocabulary), byte_vocabulary), expected
    )
    assert_rows_equal(
        decode(encode(documents(spark, []), byte_vocabulary), byte_vocabulary), []
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, byte_vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 256), 50_256, 60_000, 464], k=12) for _ in range(200)
    ]
    expected = [
        (ids, REFERENCE_BYTE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    ids_df = report(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
    assert_rows_equal(decode(ids_df, byte_vocabulary), expected)
    invalid_ids_df = report(spark, [(None,), ([None, -1, 64],)], "token_ids array<int>")
    assert_rows_equal(
        decode(invalid_ids_df, byte_vocabulary).select("decoded"), [("",), ("a",)]
    )


def test_count_tokens_handles_edge_cases(spark, word_vocabulary, byte_vocabulary):
    docs_df = add_extra_columns(documents(spark, EDGE_CASE_ROWS), "n_tokens")
    for vocabulary, reference in (word_vocabulary, REFERENCE_WORD_TOKENIZER), (
        byte_vocabulary,
        REFERENCE_BYTE_TOKENIZER,
    ):
        expected = [
            (doc_id, text, len(reference_token_ids(reference, text)), "a.b")
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert_rows_equal(count_tokens(docs_df, vocabulary), expected)
    assert_rows_equal(count_tokens(documents(spark, []), word_vocabulary), [])


def test_jobs_match_reference_on_sample_corpus(spark, larger_sample):
    docs = read_sample_table(larger_sample, "documents")
    expected_round_trips, expected_counts = [], []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids, n_tokens = reference_token_ids(REFERENCE_BYTE_TOKENIZER, text), len(
            reference_token_ids(REFERENCE_WORD_TOKENIZER, text)
        )
        digests = (
            hashlib.sha256(data).hexdigest() for data in (np.uint32(ids), text.encode())
        )
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_rows_equal(bpe_round_trip(spark, larger_sample), expected_round_trips)
    assert_rows_equal(document_token_counts(spark, larger_sample), expected_counts)


def test_round_trip_encodes_once_without_shuffle(spark, sample):
    plan = get_physical_plan(bpe_round_trip(spark, sample))
    assert plan.count("makeValid") == 1 and "Exchange" not in plan


def test_rejects_unsupported_tokenizer_configs(word_vocabulary):
    spec = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Vocabulary(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    with pytest.raises(ValueError, match="made before it"):
        Vocabulary(
            spec | {"model": spec["model"] | {"merges": spec["model"]["merges"][::-1]}}
        )
    with pytest.raises(ValueError, match="end-of-word"):
        SpeculativeEncoder(word_vocabulary)
