"""Tests for frequent terms and source distances against a dictionary-based reference."""

import random
import re
from collections import Counter

import pytest

from cartcast.llm.divergence import SourceProfiles
from cartcast.llm.frequent_terms import (
    PREFIX_LENGTHS,
    find_frequent_prefixes,
    count_terms_per_batch,
)
from cartcast.llm.jobs import source_divergence
from cartcast.operators.reshape import report
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    generate_text,
    add_extra_columns,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    session_settings,
)


def make_corpus_df(spark, rows):
    return report(spark, rows, "lang string, source string, text string").repartition(3)


def extract_terms(text):
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_divergence(rows, min_documents, smoothing, k):
    """Return the expected rows for source distances and each source's top ``k`` distinctive terms."""
    distances, distinctive_terms = [], []
    for lang in {row[0] or "" for row in rows}:
        docs = [
            (source or "", extract_terms(text))
            for doc_lang, source, text in rows
            if (doc_lang or "") == lang
        ]
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        frequent_terms = [
            term for term, count in doc_freqs.items() if count >= min_documents
        ]
        counts = {source: Counter() for source in [None, *dict(docs)]}
        for source, terms in docs:
            counts[source].update(terms)
            counts[None].update(terms)
        shares = {}
        for source, term_counts in counts.items():
            total = sum(term_counts[term] + smoothing for term in frequent_terms)
            shares[source] = [
                1 + 10**9 * (term_counts[term] + smoothing) // total
                for term in frequent_terms
            ]
        lang_shares = shares.pop(None)
        for source, source_shares in shares.items():
            for other_source in shares.keys() - {source}:
                distance = sum(
                    (p - q) ** 2 // q
                    for p, q in zip(source_shares, shares[other_source])
                )
                distances.append((lang, source, other_source, distance))
            observed = (
                entry
                for entry in zip(frequent_terms, source_shares, lang_shares)
                if counts[source][entry[0]]
            )
            top_k = sorted(
                (-((p - q) ** 2 // q), term) for term, p, q in observed if p > q
            )[:k]
            distinctive_terms += [
                (lang, source, t.decode(), -d, rank)
                for rank, (d, t) in enumerate(top_k, 1)
            ]
    return distances, distinctive_terms


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    langs = ["en", "de", None]
    sources = ["hot"] * 6 + [None, "", "é", *"abcdefgh"]
    rows = [
        (rng.choice(langs), rng.choice(sources), generate_text(rng, 40))
        for _ in range(150)
    ]
    rows += [("", source, text) for source in "xyz" for text in EDGE_CASE_TEXTS]
    rows += [("en", "a", f"Same SAME samer samest{'q' * 5000} ÉTÉ été")] * 3
    rows += [("en", "silent", "1 2 3"), ("en", "long", generate_text(rng, 200_000))]
    return rows + [("rare", "a", "one"), ("rare", "b", None), ("alone", "a", "")]


def test_prefixes_are_filtered_by_exact_document_frequency(
    spark, odd_rows, monkeypatch
):
    monkeypatch.setattr("cartcast.llm.frequent_terms._BATCH_POSTINGS", 500)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        term_counts_df = count_terms_per_batch(make_corpus_df(spark, odd_rows))
    levels = list(find_frequent_prefixes(term_counts_df, 3))
    for prefixes_df, prev_length, prefix_length in zip(
        levels, [0, *PREFIX_LENGTHS], PREFIX_LENGTHS
    ):
        doc_freqs = Counter(
            (lang or "", prefix)
            for lang, _, text in odd_rows
            for prefix in {
                term[:prefix_length]
                for term in extract_terms(text)
                if len(term) >= prev_length
            }
        )
        expected = [
            (*key, n, len(key[1]) < prefix_length)
            for key, n in doc_freqs.items()
            if n >= 3
        ]
        assert_rows_equal(
            prefixes_df.select("lang", "prefix", "documents", "is_whole"), expected
        )
    assert PREFIX_LENGTHS[len(levels) - 2] <= 5006 < PREFIX_LENGTHS[len(levels) - 1]


@pytest.mark.parametrize("limit", ["_COUNTS_AT_ONCE", "_BATCH_BYTES"])
def test_term_counts_are_complete_with_small_batches(
    spark, odd_rows, monkeypatch, limit
):
    monkeypatch.setattr(f"cartcast.llm.frequent_terms.{limit}", 7)
    rows = [row for row in odd_rows if row[1] != "long"]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        term_counts_df = count_terms_per_batch(make_corpus_df(spark, rows))
    grouped = term_counts_df.selectExpr("lang", "term", "inline(sources)").groupBy(
        "lang", "term", "source"
    )
    expected = Counter(
        (lang or "", term, source or "")
        for lang, source, text in rows
        for term in extract_terms(text)
    )
    assert_rows_equal(
        grouped.sum("count"), [(*key, count) for key, count in expected.items()]
    )


def test_handles_edge_cases_column_collisions_and_small_tiles(
    spark, as_if_large, odd_rows
):
    rows = [
        row for row in odd_rows if max(map(len, extract_terms(row[2])), default=0) < 16
    ]
    docs_df = add_extra_columns(
        make_corpus_df(spark, rows), "term", "count", "share", "total"
    )
    profiles = SourceProfiles(docs_df, min_documents=2, smoothing=10**10)
    expected_distances, expected_terms = brute_force_divergence(rows, 2, 10**10, 7)
    assert_rows_equal(
        profiles.telling_terms(7).drop("count", "share", "lang_share"), expected_terms
    )
    assert_rows_equal(profiles.distances(), expected_distances)

    profiles = SourceProfiles(docs_df)
    expected_distances, expected_terms = brute_force_divergence(rows, 3, 1, 7)
    assert ("rare", "a", "b", 0) in expected_distances
    assert_rows_equal(
        profiles.telling_terms(7).drop("count", "share", "lang_share"), expected_terms
    )
    assert_rows_equal(
        profiles.distances(tile_sources=3, tile_cells=50), expected_distances
    )
    assert not re.search("Cartesian|Broadcast", get_physical_plan(profiles.distances()))


def test_empty_corpus_returns_empty_report(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(source_divergence(spark, str(tmp_path)), [])


def test_job_matches_sql_definition_on_sample_corpus(spark, sample):
    assert_tables_equal(
        source_divergence(spark, sample),
        run_sql_definition(sample, "source_divergence"),
    )
