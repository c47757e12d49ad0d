"""Tests for tokenisation, hashing, chunking and the logistic solver. These run without Spark."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.batches import iter_chunk_slices
from cartcast.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from cartcast.llm.words import Words, window_hashes

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\x00 \t\n\u00a0", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_splits_words_on_ascii_whitespace(texts, lower):
    words = Words.between_spaces(pa.array(texts, pa.string())[1:], lower)
    encoded = [(text or "").encode() for text in texts[1:]]
    expected = [
        b" ".join((text.lower() if lower else text).split()) for text in encoded
    ]
    assert words.joined(np.ones(len(words.starts), bool)).to_pylist() == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_window_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    hashes = window_hashes(
        Words.between_spaces(pa.array(texts, pa.string())).hashes(), width
    )
    tokens = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    ngrams = [
        tuple(row[i : i + width]) for row in tokens for i in range(len(row) - width + 1)
    ]
    pairs = set(zip(ngrams, hashes.values, strict=True))
    assert len(pairs) == len(set(ngrams)) == len(set(hashes.values))


def test_word_hashes_avoid_polynomial_hash_collision_on_thue_morse_strings():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(1 << 15))
    texts = pa.array([thue_morse, thue_morse.translate({97: 98, 98: 97})])
    assert len(set(Words.between_spaces(texts).hashes().values)) == 2


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["«Été», it’s\u00a0A-1…\u3002抹茶!"]))
    assert words.joined(np.ones(6, bool))[0].as_py().decode() == "été it s a 1 抹茶"


def test_chunks_cover_all_rows_and_isolate_large_values():
    chunks = iter_chunk_slices(pa.array(["aa", None, "bb", "c" * 9, "", "d"]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 3), (3, 4), (4, 6)]


def test_lasso_recovers_weights_and_zeroes_irrelevant_features():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    probabilities = sigmoid(0.5 + features @ [2.0, -1.0, 0.0, 0.0])
    sparse = SparseMatrix(*features.nonzero(), features.ravel(), features.shape)
    for matrix in features, sparse:
        intercept, weights = fit_logistic(
            matrix, probabilities, np.ones(4000), lasso=2.0
        )
        assert [intercept, *weights[:2]] == pytest.approx([0.5, 2, -1], abs=0.03)
        assert not weights[2:].any()
