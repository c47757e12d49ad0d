"""Tests for overwriting the outputs of a previous job run."""

import pytest
from pyspark.sql import functions as F
from cartcast.streaming.runner import append_batch, read_appended
from cartcast.workspace import store_table
from tests.support import assert_rows_equal


def test_rerun_replaces_table_and_backs_up_previous_files(spark, tmp_path):
    store_table(spark.range(2), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "_remarks.txt").write_text("left by a user")
    original_files = {
        file.name: file.read_bytes() for file in (tmp_path / "numbers").iterdir()
    }
    assert_rows_equal(store_table(spark.range(5, 6), str(tmp_path), "numbers"), [(5,)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert {
        file.name: file.read_bytes() for file in backup_dir.iterdir()
    } == original_files


def test_failed_rerun_preserves_existing_table(spark, tmp_path):
    store_table(spark.range(2), str(tmp_path), "numbers")
    failing_df = spark.range(9).where(
        F.assert_true(F.col("id") < 8, "lost its input").isNull()
    )
    with pytest.raises(Exception, match="lost its input"):
        store_table(failing_df, str(tmp_path), "numbers")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/numbers"), [(0,), (1,)])


def test_store_table_can_overwrite_its_source_table(spark, tmp_path):
    original_df = store_table(spark.range(2), str(tmp_path), "numbers")
    assert_rows_equal(
        store_table(original_df.selectExpr("id + 7 AS id"), str(tmp_path), "numbers"),
        [(7,), (8,)],
    )


def test_replayed_batch_is_read_exactly_once(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    assert_rows_equal(read_appended(spark, str(tmp_path), "id bigint"), [(0,), (1,)])
