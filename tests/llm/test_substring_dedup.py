"""Tests for substring deduplication against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartcast.llm.jobs import repeated_passages
from cartcast.llm.ragged import RaggedArray, mix64
from cartcast.llm.repeats import find_duplicate_fingerprints
from cartcast.llm.substring_dedup import remove_repeated_passages, deduplicate_passages
from cartcast.operators.reshape import report
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    documents,
    generate_text,
    add_extra_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal, get_physical_plan


def brute_force_substring_dedup(rows, window):
    words_per_doc = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[i:] for i in range(window)))) for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


@pytest.mark.parametrize("window", [1, 3, 7])
def test_edge_cases_and_frequent_passage_match_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    shared_passage = generate_text(rng, 12)
    texts = [" ".join(rng.choices("abcA", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 9)}\n{shared_passage}\t{generate_text(rng, 3)}"
        for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 70_000)} {shared_passage} {generate_text(rng, 99)}",
    ]
    duplicate_text = generate_text(rng, 20)
    rows = [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, shared_passage),
        (None, shared_passage),
    ]
    docs_df = add_extra_columns(
        documents(spark, rows), "name", "removed", "n_words", "kept_text", "value"
    )
    result_df = remove_repeated_passages(docs_df, window)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    expected = list(brute_force_substring_dedup(rows, window))
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text"), expected
    )


def test_windows_merge_into_maximal_intervals(spark):
    rows = [
        (1, "a b c x y z q a b c d"),
        (2, "x y z"),
        (3, "b c d"),
        (4, "s s s s"),
        (5, "q a"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "removed"
    )
    intervals = {
        row.doc_id: [tuple(span) for span in row.removed] for row in result_df.collect()
    }
    assert intervals == {
        1: [(0, 6), (7, 11)],
        2: [(0, 3)],
        3: [(0, 3)],
        4: [(0, 4)],
        5: [],
    }


def test_preserves_unaffected_texts_and_drops_fully_duplicated_rows(spark):
    rows = [(1, "a b c\n d"), (2, "a  b c"), (3, " e\n\nf g "), (4, None), (5, "")]
    deduped_df = deduplicate_passages(
        add_extra_columns(documents(spark, rows), "n_words", "row"), 3
    )
    expected = [(1, "d"), *rows[2:]]
    assert_rows_equal(deduped_df, [(*row, "n_words", "row", "a.b") for row in expected])
    assert_rows_equal(deduplicate_passages(documents(spark, [])), [])


def test_remaining_text_preserves_line_breaks_and_indentation(spark):
    expected_by_text = {
        "Title\n\n  x y z\n\n  one\n\ttwo\n": "Title\n\n  one\n\ttwo\n",
        "caf\u00e9 x y\nz\n\nthree  four": "caf\u00e9\n\nthree  four",
        "\n x y z\n five\nsix x y z seven\n\nx y z\n": "five\nsix seven",
        " x y z ": None,
    }
    deduped_df = deduplicate_passages(
        documents(spark, list(enumerate(expected_by_text))), 3
    )
    assert_rows_equal(
        deduped_df, [row for row in enumerate(expected_by_text.values()) if row[1]]
    )


@pytest.mark.parametrize("window", [1, 4])
def test_in_place_removal_keeps_same_words_as_brute_force(spark, window):
    rng = random.Random(window)
    alphabet = ["a", "b", "\u00fc", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(200)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                f"{generate_text(rng, 200_000)}\n{texts[0]}",
                *texts[:9],
            ]
        )
    )
    deduped_rows = deduplicate_passages(documents(spark, rows), window).collect()
    actual = {
        doc_id: " ".join(re.findall(r"[^ \t-\r]+", text or ""))
        for doc_id, text in deduped_rows
    }
    expected = brute_force_substring_dedup(rows, window)
    assert actual == {
        doc_id: kept_text
        for doc_id, _, n_removed, kept_text in expected
        if kept_text or not n_removed
    }


def test_finds_duplicate_fingerprints_across_small_chunks(spark):
    rng = np.random.default_rng(0)
    arrays = [
        rng.integers(4000, size=rng.integers(30)).astype(np.uint64) for _ in range(200)
    ]
    counts = Counter(np.concatenate(arrays))

    def compute_fingerprints(values):
        fingerprints = RaggedArray.of_bytes(values, np.uint64)
        return fingerprints, mix64(fingerprints.values)

    rows = [(row_id, items.tobytes()) for row_id, items in enumerate(arrays)]
    df = report(spark, rows, "name int, value binary").repartition(3)
    duplicate_positions = [
        [i for i, item in enumerate(items) if counts[item] > 1] for items in arrays
    ]
    expected = [
        (row_id, positions)
        for row_id, positions in enumerate(duplicate_positions)
        if positions
    ]
    assert_rows_equal(
        find_duplicate_fingerprints(
            df, compute_fingerprints, expected=10**9, chunk_size=300
        ),
        expected,
    )


def test_job_matches_sql_definition_on_sample_corpus(spark, sample):
    result_df = repeated_passages(spark, sample)
    assert get_physical_plan(result_df).count("ArrowEvalPython [_cut(") == 1
    assert_tables_equal(result_df, run_sql_definition(sample, "repeated_passages"))
