"""Tests for ingesting raw CSV exports and purchase logs. The malformed records are synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq

from cartcast.features.matrix import train_features
from cartcast.intake.loaders import load_order_lines_csv, upsert_catalogue_csv
from cartcast.intake.purchase_log import history_from_feed
from cartcast.sources.tables import InputTables
from tests.shops import START_TIME, TINY_SHOP
from tests.support import make_arrow_table, assert_rows_equal, write_tables

LINE_HEADER = "order_id,product_id,add_to_cart_order,reordered"
PRODUCT_HEADER = "product_id,product_name,aisle_id,department_id"


def test_routes_valid_lines_and_records_rejects_with_raw_text_and_reason(
    spark, tmp_path
):
    reordered_columns_csv = '\ufeffreordered,note,"product_id",add_to_cart_order,order_id\r\n1,"a,b", +07 ,2,5'
    files = [
        (
            1,
            "priors",
            START_TIME,
            f"{LINE_HEADER}\n1,2,3,0\n\n1,2,3\n1,2,3000000000,0\n{LINE_HEADER}\n",
        ),
        (2, "train", START_TIME, reordered_columns_csv),
        (3, "train", START_TIME, "order_id,product_id\n1,2"),
    ]
    load_order_lines_csv(
        spark, write_tables(tmp_path / "in", csv_drops=files), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/prior_lines"), [(1, "priors", 1, 2, 3, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/train_lines"), [(2, "train", 5, 7, 2, 1)]
    )
    expected_rejects = [
        (1, "priors", 2, "1,2,3", "field_count"),
        (1, "priors", 3, "1,2,3000000000,0", "bad_add_to_cart_order"),
        (1, "priors", 4, LINE_HEADER, "bad_order_id"),
        (3, "train", 1, "1,2", "missing_column"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected_lines"), expected_rejects
    )


def test_catalogue_upsert_ignores_duplicate_and_stale_files(spark, tmp_path):
    newer_file = (
        1,
        "products",
        START_TIME,
        f'{PRODUCT_HEADER}\n3,rye,9,9\n3,"spelt, ""fine""",8,8\n4,,1,1',
    )
    older_file = (
        2,
        "products",
        START_TIME - timedelta(days=1),
        f"{PRODUCT_HEADER}\n3,wheat,7,7",
    )
    expected = [(*row, "kept") for row in TINY_SHOP["products"] if row[0] != 3]
    expected += [(3, 'spelt, "fine"', 8, 8, "replaced"), (4, None, 1, 1, "inserted")]

    def upsert_and_verify(file):
        inputs = write_tables(tmp_path / f"in-{file[0]}", **TINY_SHOP, csv_drops=[file])
        assert_rows_equal(upsert_catalogue_csv(spark, inputs, str(tmp_path)), expected)
        return sorted((tmp_path / "products").rglob("*"))

    stored_files = upsert_and_verify(newer_file)
    assert upsert_and_verify(newer_file) == stored_files
    upsert_and_verify(older_file)


def test_builds_input_tables_from_purchase_log_only(spark, tmp_path):
    def make_event(
        event_id, order_id, user_id, product_id, cart_position, offset_hours
    ):
        placed_at = (
            None if offset_hours is None else START_TIME + timedelta(hours=offset_hours)
        )
        return (
            event_id,
            order_id,
            user_id,
            99,
            product_id,
            cart_position,
            1,
            placed_at,
            START_TIME,
        )

    # The log starts on a Saturday. Order 7 is user 1's second; its later event has another user_id.
    events = [
        *(
            make_event(1, 9, 1, 20, 5, 23),
            make_event(2, 9, 1, 10, 5, 23),
            make_event(3, 9, 1, 20, 8, 23),
        ),
        *(
            make_event(4, 7, 1, 20, 3, 25),
            make_event(5, 7, 2, 30, 1, 26),
            make_event(6, 8, 1, 30, 4, 2400),
        ),
        *(
            make_event(7, 5, 3, 10, 1, 0),
            make_event(8, 6, None, None, 1, 0),
            make_event(9, 6, 3, 10, 1, None),
        ),
    ]
    pq.write_table(
        make_arrow_table("line_feed", events[::-1] + events),
        tmp_path / "line_feed.parquet",
    )
    for _ in range(2):
        history_from_feed(spark, str(tmp_path), f"{tmp_path}/out")
    output_tables = InputTables(spark, f"{tmp_path}/out")
    expected_orders = [(9, 1, "prior", 1, 6, 23, None), (7, 1, "prior", 2, 0, 1, 1.0)]
    expected_orders += [(8, 1, "train", 3, 1, 0, 30.0), (5, 3, "prior", 1, 6, 0, None)]
    assert_rows_equal(output_tables.orders, expected_orders)
    expected_lines = [
        (9, 10, 1, 0),
        (9, 20, 2, 0),
        (7, 30, 1, 0),
        (7, 20, 2, 1),
        (5, 10, 1, 0),
    ]
    assert_rows_equal(output_tables.prior_lines, expected_lines)
    assert_rows_equal(output_tables.train_lines, [(8, 30, 1, 1)])
    expected_rejects = [(8, "missing_user_id"), (9, "missing_placed_at")]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejected_events"), expected_rejects
    )
    labelled_df = train_features(spark, f"{tmp_path}/out").select(
        "product_id", "UP_orders", "label"
    )
    assert_rows_equal(labelled_df, [(10, 1, 0), (20, 2, 0), (30, 1, 1)])
