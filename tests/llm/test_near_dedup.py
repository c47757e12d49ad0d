"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import near_dedup
from cartcast.llm.hamming_index import HammingIndex
from cartcast.llm.jobs import near_duplicates
from cartcast.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from cartcast.llm.ragged import RaggedArray, mix64
from cartcast.operators.reshape import report
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    documents,
    replace_random_words,
    generate_text,
    add_extra_columns,
    words,
)
from tests.support import assert_rows_equal, assert_tables_equal, to_sorted_rows

DOC_COPY_SCHEMA = "doc_id bigint, text string, copy int"


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_dedup(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, a_shingles), (b, b_shingles) in itertools.combinations(shingle_sets, 2):
        overlap = len(a_shingles & b_shingles)
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(a_shingles) + len(b_shingles) - overlap
        )
        if is_similar and None not in (a, b):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (key, len(doc_shingles), min(groups[key]), min(groups[key]) == key)
        for key, doc_shingles in shingle_sets
    ]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_key(errors):
    index = HammingIndex(5, 6, errors)
    rng = np.random.default_rng(0)
    signatures = rng.integers(1 << 16, size=(2000, index.symbols)).astype(np.uint16)
    # Errors spread evenly across chunks are the worst case: one beyond the radius leaves no matching chunk.
    flip_order = rng.random((2000, index.chunks, index.chunk_symbols)).argsort(axis=2)
    flip_order = (
        (flip_order + rng.random(flip_order.shape))
        .reshape(2000, -1)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    for errors, expected in (index.radius, True), (index.radius + 1, False):
        key_matches = index.keys(signatures) == index.keys(
            signatures ^ (flip_order < errors)
        )
        assert (key_matches.any(axis=1) == expected).all()


def test_signature_distances_follow_binomial_distribution():
    index = HammingIndex.for_similarity(0.85)
    hashes = mix64(np.arange(1, 1 + 5000 * 40, dtype=np.uint64)).reshape(5000, 40)
    left_sigs, right_sigs = (
        index.sign(RaggedArray.of_matrix(subset))
        for subset in (hashes[:, :37], hashes[:, 3:])
    )
    distances = (index.unpack(left_sigs) != index.unpack(right_sigs)).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.symbols, rel=0.1)
    assert distances.max() <= index.radius and index.miss_chance(0.85) <= 1e-5


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 30_000])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, block_bytes
):
    rng = random.Random(0)
    base = words(rng, 150)
    passage = generate_text(rng, 80)
    chain = [words(rng, 90)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    cluster = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(150)]
    long_doc = words(rng, 60_000)
    borderline = words(rng, 24)
    word_lists = [
        *chain,
        *cluster,
        long_doc,
        replace_random_words(rng, long_doc, 300),
        borderline,
        borderline[:21],
        borderline[4:],
    ]
    texts = [" ".join(word_list) for word_list in word_lists]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 40))}" for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (900, passage),
        (900, passage),
        (900, "é"),
        (None, passage),
    ]
    docs_df = add_extra_columns(
        documents(spark, rows), "signature", "family", "kept", "component_id"
    )
    groups_df = find_near_duplicate_groups(docs_df, 0.85, block_bytes=block_bytes)
    assert_rows_equal(groups_df, brute_force_near_dedup(rows, 85))


def test_dense_cluster_and_shared_boilerplate_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    tile_row_counts = []
    original_compare = near_dedup._SimilarityMatcher.compare

    def spy_compare(matcher, tiles, *args, **kwargs):
        tile_row_counts.append(tiles.count())
        return original_compare(matcher, tiles, *args, **kwargs)

    base = words(rng, 300)
    cluster_rows = [
        (doc_id, " ".join(replace_random_words(rng, base, 1))) for doc_id in range(1500)
    ]
    boilerplate = generate_text(rng, 150)
    boilerplate_rows = [
        (doc_id, f"{boilerplate} {generate_text(rng, 50)}")
        for doc_id in range(2000, 3500)
    ]
    monkeypatch.setattr(near_dedup._SimilarityMatcher, "compare", spy_compare)
    groups_df = find_near_duplicate_groups(
        documents(spark, cluster_rows + boilerplate_rows), block_bytes=100_000
    )
    assert_rows_equal(
        groups_df.groupBy("component_id").count().where("count > 1"), [(0, 1500)]
    )
    assert sum(tile_row_counts) < 1.1 * len(cluster_rows)


def test_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(random.Random(2), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (5, text.upper()),
        (8, None),
        (9, None),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(add_extra_columns(documents(spark, rows), "kept"))
    assert_rows_equal(
        deduped_df, [(*row, "kept", "a.b") for row in rows if row[0] not in (5, 7)]
    )
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])


def test_repeated_rows_are_deduplicated_regardless_of_partitioning(spark):
    first, second, third = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    distinct_rows = [(1, first), (1, second), (2, None)]
    null_id_rows = [(None, third)] * 2
    rows = [*distinct_rows * 50, *[(3, first)] * 2, *null_id_rows]
    numbered_df = report(
        spark, [(*row, n) for n, row in enumerate(rows)], DOC_COPY_SCHEMA
    )
    results = [
        to_sorted_rows(drop_near_duplicates(numbered_df.repartition(num_partitions)))
        for num_partitions in (1, 5)
    ]
    assert results[0] == results[1]
    assert Counter(row[:2] for row in results[0]) == Counter(
        [*distinct_rows, *null_id_rows]
    )


def test_job_matches_sql_definition_on_sample_corpus(spark, larger_sample):
    expected = run_sql_definition(larger_sample, "near_duplicates")
    assert_tables_equal(near_duplicates(spark, larger_sample), expected)
