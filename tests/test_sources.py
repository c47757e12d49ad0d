"""Tests for input readers, shared folder configuration and the CLI."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from cartcast.features.matrix import train_features
from cartcast.plans.history_build import build_history
from cartcast.sources.schemas import SCHEMAS
from cartcast.sources.tables import Inputs, InputTables
from cartcast.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from tests.shops import TINY_SHOP
from tests.support import assert_rows_equal, assert_tables_equal, session_settings

HISTORY_TABLES = ["basket_orders", "products", "prior_lines", "train_lines"]


@pytest.fixture
def csv_files(tmp_path):
    """Write the TINY_SHOP history tables as CSV with reversed columns and an extra leading column."""
    for table in HISTORY_TABLES:
        with open(tmp_path / f"{table}.csv", "w", newline="") as file:
            rows = [list(SCHEMAS[table]), *TINY_SHOP[table]]
            csv.writer(file).writerows(["note", *row[::-1]] for row in rows)
    return {table: str(tmp_path / f"{table}.csv") for table in HISTORY_TABLES}


def test_csv_columns_are_matched_by_name(spark, tiny, csv_files):
    inputs = Inputs(csv=csv_files)
    for table in HISTORY_TABLES:
        assert_tables_equal(
            InputTables(spark, inputs).read(table), InputTables(spark, tiny).read(table)
        )
    assert_tables_equal(train_features(spark, inputs), train_features(spark, tiny))
    assert_tables_equal(build_history(spark, inputs), build_history(spark, tiny))


def test_reads_multiline_product_name(spark, csv_files):
    Path(csv_files["products"]).write_text(
        ",".join(SCHEMAS["products"]) + '\n1,"oat\nmilk",3,4\n'
    )
    assert_rows_equal(
        InputTables(spark, Inputs(csv=csv_files)).products, [(1, "oat\nmilk", 3, 4)]
    )


def test_rejects_csv_files_with_inconsistent_headers(spark, tmp_path):
    columns = list(SCHEMAS["prior_lines"])
    for filename, header in ("a.csv", columns), ("b.csv", columns[::-1]):
        (tmp_path / filename).write_text(",".join(header) + "\n1,2,3,0\n")
    with pytest.raises(Exception, match="header does not conform"):
        InputTables(
            spark, Inputs(csv={"prior_lines": str(tmp_path)})
        ).prior_lines.collect()


def test_missing_column_fails_before_writing_output(spark, csv_files, tmp_path):
    Path(csv_files["train_lines"]).write_text("order_id,product_id\n1,2\n")
    with pytest.raises(
        ValueError, match="train_lines lacks .* add_to_cart_order, reordered"
    ):
        build_history(spark, Inputs(csv=csv_files), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_invalid_cast_fails_with_ansi_mode_disabled(spark, csv_files):
    # The malformed record is synthetic.
    Path(csv_files["prior_lines"]).write_text(
        ",".join(SCHEMAS["prior_lines"]) + "\n1,two,3,0\n"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(
            Exception, match="prior_lines.product_id is not a valid bigint: two"
        ):
            InputTables(spark, Inputs(csv=csv_files)).prior_lines.collect()


def test_shared_folder_setting_is_required_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={SHARED_FOLDER_SETTING: "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
