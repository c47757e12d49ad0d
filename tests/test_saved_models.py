"""Tests for jobs that use saved models, with a row-by-row tree traversal as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from cartcast.limits import MODEL_ROWS
from cartcast.models.ensemble import Node, TreeModel, load_model, save_model
from cartcast.models.scoring import score
from tests.slow_trees import ReferenceTreeScorer
from tests.support import session_settings


@pytest.fixture(scope="module", params=["sample", "lopsided"])
def slow(request):
    return ReferenceTreeScorer(request.getfixturevalue(request.param))


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    old_model, new_model = (
        TreeModel([Node(n, 0, node_value=1.0)], 2, n) for n in (1, 2)
    )
    save_model(spark, old_model, str(tmp_path))
    original_parquet = DataFrameWriter.parquet

    def fail_on_metadata_write(writer, path, **options):
        if "saved_models" in path:
            raise InterruptedError
        original_parquet(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_metadata_write)
        save_model(spark, new_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == old_model
    save_model(spark, new_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == new_model


def test_rejects_missing_oversized_and_malformed_models(spark, tiny):
    with pytest.raises(ValueError, match="no saved model 'other'"):
        load_model(spark, tiny, "other")
    with session_settings(spark, {MODEL_ROWS.setting: 3}), pytest.raises(
        ValueError, match=" 3 "
    ):
        load_model(spark, tiny)
    features_df = spark.sql("SELECT 1 AS x")
    with pytest.raises(ValueError, match="unknown feature 'y'"):
        score(features_df, TreeModel([Node(1, 0, "y")], features=["x"]))
    with pytest.raises(Exception, match="has a cycle"):
        score(
            features_df, TreeModel([Node(1, 0, "x", 5.0, left_no=0)], features=["x"])
        ).collect()
