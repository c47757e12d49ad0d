"""Staged AUC (after each tree) is exact for any partitioning of the scores and runs in few Spark jobs."""

import uuid

import pytest
from pyspark.sql import functions as F
from cartcast.operators.auc import roc_auc, staged_auc


@pytest.mark.parametrize("slice_rows", [170, 1_000_000])
def test_staged_auc_exactly_matches_per_stage_roc_auc(spark, monkeypatch, slice_rows):
    monkeypatch.setattr("cartcast.operators.auc._SLICE_ROWS", slice_rows)
    special_floats_expr = (
        "double(elt(int(id % 5) + 1, 'NaN', 'inf', '-inf', '0.0', '-0.0'))"
    )
    scores_df = spark.range(0, 2000, 1, 5).selectExpr(
        "int(pmod(xxhash64(id), 10) < id % 7) AS label",
        f"array(sin(id) + id % 7, double(id % 7), 1D, {special_floats_expr}) AS scores",
    )
    exploded_df = scores_df.select(
        "label", F.posexplode("scores").alias("stage", "score")
    )
    expected = roc_auc(exploded_df, ["stage"]).select("stage", "auc").collect()
    assert sorted(staged_auc(scores_df, "scores", 4, 2000).collect()) == sorted(
        expected
    )
