"""Tests for how many times the incremental and streaming jobs scan their data. All rows are synthetic."""

import pytest

from cartcast.history.incremental import roll_history_forward
from cartcast.limits import BROADCAST_ROWS, BUCKET_ROWS, MAX_PUSHDOWN_KEYS
from cartcast.sources import bucketed
from cartcast.sources.keyed_table import PublishedTable
from cartcast.sources.tables import InputTables
from cartcast.streaming.baskets import stream_next_baskets
from cartcast.streaming.statistics import stream_user_product_upsert, user_product_table
from tests.shops import START_TIME, TINY_SHOP
from tests.support import assert_rows_equal, session_settings, write_tables

# Make even a tiny batch exceed the key pushdown limit, and optionally the broadcast limit too.
MANY_KEYS_SETTINGS = {MAX_PUSHDOWN_KEYS.setting: 1}
HUGE_BATCH_SETTINGS = {**MANY_KEYS_SETTINGS, BROADCAST_ROWS.setting: 1}
BATCH_SIZES = pytest.mark.parametrize(
    "limits", [{}, HUGE_BATCH_SETTINGS], ids=["small", "huge"]
)

# In order: a new order with a duplicate event, a late-arriving line for an existing order, a new
# user, a guest (null user_id) and an event with a null product_id.
EVENTS = [
    (1, 14, 1, 4, 3, 1, 1, START_TIME, START_TIME),
    (1, 14, 1, 4, 3, 1, 1, START_TIME, START_TIME),
    (2, 21, 2, 1, 2, 3, None, None, START_TIME),
    (3, 51, 5, 1, 7, 1, 0, START_TIME, START_TIME),
    (4, 61, None, 1, 7, 1, 0, START_TIME, START_TIME),
    (5, 33, 3, 3, None, 1, 0, START_TIME, START_TIME),
]
# Adds a duplicate line, an orphan line with no matching order and a line whose order has a null user_id.
EDGE_CASE_SHOP = TINY_SHOP | {
    "basket_orders": [*TINY_SHOP["basket_orders"], (71, None, "prior", 1, 0, 8, None)],
    "prior_lines": [
        *TINY_SHOP["prior_lines"],
        (21, 10, 2, 0),
        (99, 2, 1, 1),
        (71, 3, 1, 0),
    ],
    "line_feed": EVENTS,
}
NEXT_BASKETS = [(1, 4, "2 3 10"), (2, 3, "2 10"), (5, 1, "7")]


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Return a function that counts the actions and writes so far whose input paths contain a substring."""
    dataframe_cls = type(spark.range(0))
    scanned_paths = []

    def track_input_files(action):
        def wrapper(df, *args):
            scanned_paths.append(" ".join(df.inputFiles()))
            return action(df, *args)

        return wrapper

    for name in ("count", "collect", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, track_input_files(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(track_input_files(dataframe_cls.write.fget))
    )
    return lambda substring: sum(substring in paths for paths in scanned_paths)


@pytest.mark.parametrize(
    "limits, passes", [(MANY_KEYS_SETTINGS, 4), (HUGE_BATCH_SETTINGS, 5)]
)
def test_next_baskets_computes_batch_size_once(
    spark, tmp_path, passes_over, limits, passes
):
    with session_settings(spark, limits):
        assert_rows_equal(
            stream_next_baskets(spark, write_tables(tmp_path, **EDGE_CASE_SHOP)),
            NEXT_BASKETS,
        )
    assert passes_over("/received/") == passes


@BATCH_SIZES
def test_next_baskets_deduplicates_orders(spark, tmp_path, limits):
    shop = EDGE_CASE_SHOP | {"basket_orders": EDGE_CASE_SHOP["basket_orders"] * 2}
    with session_settings(spark, limits):
        assert_rows_equal(
            stream_next_baskets(spark, write_tables(tmp_path, **shop)), NEXT_BASKETS
        )


def test_next_baskets_is_empty_when_all_events_are_filtered_out(spark, tmp_path):
    data_dir = write_tables(tmp_path, **EDGE_CASE_SHOP | {"line_feed": EVENTS[-2:]})
    assert_rows_equal(stream_next_baskets(spark, data_dir), [])


def test_roll_forward_aggregates_inputs_once_without_counting_history(
    spark, tiny, tmp_path, passes_over
):
    with session_settings(spark, MANY_KEYS_SETTINGS):
        roll_history_forward(spark, tiny, str(tmp_path))
    expected_passes = {
        "prior_lines.parquet": 2,
        "train_lines.parquet": 3,
        "basket_orders.parquet": 4,
    }
    assert {name: passes_over(name) for name in expected_passes} == expected_passes
    assert passes_over("/user_product_stats/") == 3


@BATCH_SIZES
def test_roll_forward_handles_duplicate_and_orphan_rows(spark, tmp_path, limits):
    edge_case_lines = [(12, 2, 1, 1), (99, 7, 1, 0), (71, 3, 1, 1), (32, None, 2, None)]
    shop = EDGE_CASE_SHOP | {
        "basket_orders": [
            *EDGE_CASE_SHOP["basket_orders"],
            (41, 4, "prior", 1, 2, 9, None),
        ],
        "train_lines": EDGE_CASE_SHOP["train_lines"] + edge_case_lines,
    }
    with session_settings(spark, limits):
        growth_df = roll_history_forward(
            spark, write_tables(tmp_path / "in", **shop), str(tmp_path)
        )
    updated_rows = [(1, 9, 4, 4, 1, 3.0), (3, 3, 2, 2, 1, 1.5)]
    assert_rows_equal(
        growth_df, [*updated_rows, (2, 4, 2, 0, 0, 4 / 3), (4, 2, 1, 0, 0, 2 / 3)]
    )
    expected_sales = [
        (None, 1, 0),
        (2, 7, 5),
        (3, 5, 2),
        (7, 2, 0),
        (10, 4, 1),
        (15, 2, 0),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/product_sales"), expected_sales)


def test_roll_forward_without_new_lines_adds_nothing(spark, tmp_path):
    growth_df = roll_history_forward(
        spark, write_tables(tmp_path, **TINY_SHOP | {"train_lines": []})
    )
    expected = [(1, 5, 3, 0, 0), (2, 3, 2, 0, 0), (3, 1, 1, 0, 0), (4, 1, 1, 0, 0)]
    assert_rows_equal(growth_df.drop("average_basket"), expected)


def test_size_estimate_avoids_scan_for_parquet_and_counts_csv(
    spark, tmp_path, passes_over
):
    df = spark.range(50_000).selectExpr(
        "id div 100 AS order_id", "id % 100 AS product_id"
    )
    df.write.parquet(f"{tmp_path}/the shop's lines")
    df.write.csv(f"{tmp_path}/text")
    assert (
        bucketed.size_estimate(spark.read.parquet(f"{tmp_path}/the shop's lines"))
        >= 50_000
    )
    assert passes_over(".parquet") == 0
    assert bucketed.size_estimate(spark.read.csv(f"{tmp_path}/text")) == 50_000


@pytest.mark.parametrize("size, buckets", [(400, 2), (401, 5)])
def test_rewrite_keeps_bucket_count_until_size_threshold_is_exceeded(
    spark, tmp_path, size, buckets
):
    table = PublishedTable(spark, f"{tmp_path}/table", ["id"], "id bigint")
    with session_settings(spark, {BUCKET_ROWS.setting: 100}):
        table.seed(spark.range(200))
        table.upsert(1, spark.range(200, size))
        table.publish()
    assert bucketed.get_num_buckets(table.read(), "id") == buckets
    assert table.read().count() == size


@pytest.mark.parametrize(
    "job, orders", [(stream_user_product_upsert, 1), (stream_next_baskets, 2)]
)
def test_stream_scans_history_only_for_initial_load(
    spark, tmp_path, passes_over, job, orders
):
    data_dir = write_tables(tmp_path / "in", **EDGE_CASE_SHOP)
    for _ in range(2):
        job(spark, data_dir, str(tmp_path / "out"))
        assert passes_over("prior_lines.parquet") == 1
        assert passes_over("basket_orders.parquet") == orders


@BATCH_SIZES
def test_upsert_handles_duplicate_and_orphan_rows(spark, tmp_path, limits):
    upserted_rows = [(1, 3, 2, 4, 4, 14), (2, 2, 3, 5, 2, 22), (5, 7, 1, 1, 1, 51)]
    unchanged_rows = [
        (None, 3, 1, 1, 1, 71),
        (1, 2, 2, 3, 2, 11),
        (1, 10, 2, 3, 2, 11),
        (2, 10, 2, 4, 1, 21),
        (3, 3, 1, 1, 1, 31),
        (4, 7, 1, 1, 1, 41),
    ]
    with session_settings(spark, limits):
        user_product_df = stream_user_product_upsert(
            spark, write_tables(tmp_path, **EDGE_CASE_SHOP)
        )
    assert_rows_equal(user_product_df, upserted_rows + unchanged_rows)


def test_stream_table_bucket_count_scales_with_history_size(
    spark, larger_sample, tmp_path
):
    tables = InputTables(spark, larger_sample)
    rows_per_bucket = 10_000
    with session_settings(spark, {BUCKET_ROWS.setting: rows_per_bucket}):
        state_table = user_product_table(tables, str(tmp_path))
    assert (
        bucketed.get_num_buckets(state_table.read(), "user_id") * rows_per_bucket
        >= tables.prior_lines.count()
    )
