"""Multi-step jobs match reference results computed step by step on plain Python rows."""

from datetime import timedelta

import numpy as np
import pytest
from cartcast.plans.exports import predict_from_exports
from cartcast.sources.schemas import SCHEMAS
from cartcast.sources.tables import InputTables
from tests.shops import START_TIME, TINY_SHOP
from tests.slow_trees import chance
from tests.support import assert_rows_equal, to_sorted_rows, write_tables


def make_export_file(file_id, file_kind, table, *records, day=0):
    """Build a ``csv_drops`` row for a synthetic CSV export file."""
    csv_text = "\n".join([",".join(SCHEMAS[table]), *records])
    return file_id, file_kind, START_TIME + timedelta(days=day), csv_text


def test_predict_from_exports_upserts_latest_records_before_scoring(spark, tmp_path):
    export_files = [
        make_export_file(
            1,
            "orders",
            "basket_orders",
            "42,4,prior,2,4,15,30",
            "52,5,test,2,0,0,1",
            day=1,
        ),
        make_export_file(
            2,
            "orders",
            "basket_orders",
            "52,6,test,2,0,0,1",
            "51,5,prior,1,0,0,",
            "61,6,test",
        ),
        make_export_file(
            3, "orders", "basket_orders", "71,1,prior,1,0,0,", "71,7,test,1,0,0,"
        ),
        make_export_file(4, "priors", "prior_lines", "51,7,1,0", "22,10,1,1"),
        make_export_file(
            5, "priors", "prior_lines", "51,3,1,0", "51,3,1,0", "51,20,2,0", "22,2,x,1"
        ),
        make_export_file(
            6, "priors", "prior_lines", "51,3,1,0", "51,3,1,0", "51,20,2,0"
        ),
        make_export_file(7, "products", "products", "20,figs,4,4", "3,rye,2,1"),
    ]
    input_dir = write_tables(tmp_path / "in", **TINY_SHOP, csv_drops=export_files)
    output_dir = f"{tmp_path}/out"
    probability_sum = chance(1) + chance(-2)
    expected = [
        (23, 2, False, 2, probability_sum, "10"),
        (52, 5, True, 2, probability_sum, "3"),
    ]
    expected += [(71, 7, True, 0, 0.0, "None")]
    expected_lines = [line for line in TINY_SHOP["prior_lines"] if line[0] != 22]
    expected_lines += [(22, 10, 1, 1), (51, 3, 1, 0), (51, 3, 1, 0), (51, 20, 2, 0)]
    for _ in range(2):
        assert_rows_equal(predict_from_exports(spark, input_dir, output_dir), expected)
        assert_rows_equal(InputTables(spark, output_dir).prior_lines, expected_lines)
        submission_df = spark.read.csv(
            f"{output_dir}/submission_best_iter_1", header=True
        )
        assert_rows_equal(submission_df, [(str(row[0]), row[-1]) for row in expected])
    assert {(3, "rye", 2, 1), (20, "figs", 4, 4)} < set(
        to_sorted_rows(InputTables(spark, output_dir).products)
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "file_id", "reason"
    )
    assert_rows_equal(rejected_df, [(2, "field_count"), (5, "bad_add_to_cart_order")])
