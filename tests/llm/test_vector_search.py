"""Tests for exact top-k search, checked against a brute-force reference."""

import re
from operator import mul

import numpy as np
import pytest

from cartcast.llm.__main__ import main
from cartcast.llm.jobs import nearest_vectors
from cartcast.llm.vector_search import VerticalBlock, quantise, top_k_inner_products
from cartcast.operators.reshape import report
from tests.llm.texts import run_sql_definition, add_extra_columns
from tests.support import assert_rows_equal, assert_tables_equal, get_physical_plan


def vectors(spark, rows):
    return report(spark, list(rows), "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [(-sum(map(mul, query, v)), i) for i, v in candidates if i != query_id]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("spread", [2, 60, 2**28])
def test_block_search_matches_brute_force_with_ties_and_large_scores(spark, spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread, size=(600, 12))
    matrix[::3], matrix[10] = matrix[0], 0
    rows = list(enumerate(matrix.tolist(), -7))
    result = top_k_inner_products(
        vectors(spark, rows[::2]), vectors(spark, rows), 5, 2000
    )
    assert_rows_equal(result, list(brute_force_top_k(rows[::2], rows, 5)))
    assert "Broadcast" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)
    assert set(
        re.findall(r"hashpartitioning\(tile#\d+L, (\d+)", get_physical_plan(result))
    ) == {"8"}


def test_large_components_raise_only_if_returned_score_overflows(spark):
    matrix = np.random.default_rng(0).integers(-99, 99, size=(200, 4))
    matrix[0, 0], matrix[1, 0] = 64 * 10**8, -(2**50)
    rows = list(enumerate(matrix.tolist()))
    result = top_k_inner_products(vectors(spark, rows), vectors(spark, rows), 3, 40)
    assert_rows_equal(result, list(brute_force_top_k(rows, rows, 3)))
    overflow_df = vectors(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_k_inner_products(overflow_df, overflow_df, 1).collect()


def test_score_bounds_prune_most_candidates():
    matrix = np.random.default_rng(0).normal(0, 8, size=(5000, 64)).round()
    candidates, _ = VerticalBlock(np.arange(5000), matrix).survivors(matrix[0], 0, 10)
    assert 10 <= len(candidates) < 500


def test_handles_invalid_rows_column_name_collisions_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [0, 1, 1, 9])]
    rows = [
        *valid_rows,
        (1, [1, 2, 3]),
        (2, [4, 4]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    df = add_extra_columns(vectors(spark, rows), "block", "score", "rank")
    assert_rows_equal(
        top_k_inner_products(df, df, 20),
        list(brute_force_top_k(valid_rows, valid_rows, 20)),
    )
    empty_df = vectors(spark, [])
    assert_rows_equal(top_k_inner_products(df, empty_df, 3), [])
    assert_rows_equal(top_k_inner_products(empty_df, df, 3), [])


def test_quantise_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = report(spark, list(enumerate(embeddings)), "id int, embedding array<float>")
    expected = [(0, [32, -1]), *((row_id, None) for row_id in range(1, 5))]
    assert_rows_equal(df.select("id", quantise("embedding", 64)), expected)


def test_nearest_vectors_matches_sql_definition(spark, sample):
    assert_tables_equal(
        nearest_vectors(spark, sample), run_sql_definition(sample, "nearest_vectors")
    )


def test_cli_passes_options_to_job(spark, sample, tmp_path):
    main(
        [
            "nearest_vectors",
            "--data",
            sample,
            "--k",
            "2",
            "--result",
            f"{tmp_path}/found",
        ]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/found"), nearest_vectors(spark, sample, k=2)
    )
