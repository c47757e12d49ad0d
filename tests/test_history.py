"""Tests for history statistics: computation, storage, incremental updates and validation."""

import pytest

from cartcast import workspace
from cartcast.features import matrix
from cartcast.history.incremental import roll_history_forward
from cartcast.history.quality import validate_history
from cartcast.history.statistics import (
    product_stats,
    read_statistics,
    user_product_stats,
    user_stats,
    compute_user_volumes,
)
from cartcast.plans.history_build import build_history
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import Inputs
from cartcast.streaming.statistics import stream_product_stats
from tests.shops import TINY_SHOP, generate_skewed_shop
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    get_physical_plan,
    write_tables,
)


def assert_statistics(spark, stats_dir, input_dir):
    """Assert that the tables in ``stats_dir`` match the SQL definitions run on ``input_dir``.

    Each table is checked both through ``read_statistics`` and as plain Parquet.
    """
    for name in ("product_stats", "user_stats", "user_product_stats"):
        expected = run_sql_definition(input_dir, name)
        assert_tables_equal(read_statistics(spark, stats_dir, name), expected)
        assert_tables_equal(spark.read.parquet(f"{stats_dir}/{name}"), expected)


def test_product_stats_match_hand_computed_values(spark, tiny):
    expected = [
        (2, 1, 1, 4, 2, 0.5),
        (3, 2, 1, 2, 0, 0.0),
        (7, 130, 2, 1, 0, 0.0),
        (10, 1, 1, 3, 1, 1 / 3),
        (15, 2, 1, None, None, None),
    ]
    assert_rows_equal(product_stats(spark, tiny), expected)


def test_user_stats_match_hand_computed_values(spark, tiny):
    expected = [
        (1, 5, [2, 3, 10], 3, 15.0, 3, 5 / 3),
        (2, 3, [2, 10], 2, 0.0, 3, 1.0),
        (3, 1, [3], 1, 7.0, 2, 0.5),
        (4, 1, [7], 1, 30.0, 2, 0.5),
    ]
    assert_rows_equal(user_stats(spark, tiny), expected)


def test_last_order_is_selected_by_order_number_not_id(spark, tiny):
    expected = [(1, 2, 2, 11, 3), (1, 3, 1, 13, 3), (1, 10, 2, 11, 3)]
    assert_rows_equal(user_product_stats(spark, tiny).where("user_id = 1"), expected)


def test_counts_do_not_overflow_for_high_volume_user(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **TINY_SHOP | {"prior_lines": [(13, 2, 3, 1)] * 40_000}
    )
    assert_rows_equal(
        user_product_stats(spark, data_dir), [(1, 2, 40_000, 13, 120_000)]
    )


def test_rebuild_overwrites_tables_and_features_read_them(
    spark, tiny, lopsided, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    build_history(spark, tiny, str(tmp_path))
    summary_df = build_history(spark, lopsided, str(tmp_path))
    assert_tables_equal(summary_df, run_sql_definition(lopsided, "build_history"))
    assert not summary_df.inputFiles()
    assert_statistics(spark, str(tmp_path), lopsided)
    enriched_df = spark.read.parquet(f"{tmp_path}/enriched_prior_lines")
    assert_tables_equal(
        enriched_df, run_sql_definition(lopsided, "enriched_prior_lines")
    )
    assert (tmp_path / "notes.txt").exists()

    no_prior_dir = write_tables(
        tmp_path / "inputs", **generate_skewed_shop() | {"prior_lines": []}
    )
    features_df = matrix.train_features(
        spark, Inputs(no_prior_dir, statistics=str(tmp_path))
    )
    assert_tables_equal(features_df, run_sql_definition(lopsided, "train_features"))


def test_missing_column_fails_build_before_any_write(spark, tiny, tmp_path):
    (tmp_path / "train.csv").write_text("order_id,product_id\n1,2\n")
    inputs = Inputs(tiny, csv={"train_lines": str(tmp_path / "train.csv")})
    with pytest.raises(ValueError, match="reordered"):
        build_history(spark, inputs, str(tmp_path / "statistics"))
    assert not (tmp_path / "statistics").exists()


def test_incremental_update_is_resumable_and_idempotent(
    spark, lopsided, tmp_path, monkeypatch
):
    shop = generate_skewed_shop()
    output_dir = str(tmp_path / "statistics")
    original_upsert = KeyedTable.upsert

    def fail_on_user_stats_upsert(table, batch, rows):
        if table.path.endswith("/user_stats") and table.exists():
            raise InterruptedError
        original_upsert(table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_user_stats_upsert)
        roll_history_forward(spark, lopsided, output_dir)

    batch_dir = write_tables(tmp_path / "new", **shop | {"prior_lines": []})
    for _ in range(2):
        result = roll_history_forward(spark, batch_dir, output_dir)
        assert_tables_equal(
            result, run_sql_definition(lopsided, "roll_history_forward")
        )

    next_lines = shop["prior_lines"][:50]
    next_batch_dir = write_tables(
        tmp_path / "later", **shop | {"train_lines": next_lines}
    )
    roll_history_forward(spark, next_batch_dir, output_dir)
    all_lines = shop["prior_lines"] + shop["train_lines"] + next_lines
    rebuild_dir = write_tables(tmp_path / "all", **shop | {"prior_lines": all_lines})
    assert_statistics(spark, output_dir, rebuild_dir)


def test_two_incremental_updates_match_full_rebuild(spark, tmp_path):
    # Product 20 is sold before it is added to the catalogue, 21 is never sold, and 7 is removed.
    first_batch = TINY_SHOP | {
        "prior_lines": [*TINY_SHOP["prior_lines"], (13, 20, 4, 0)]
    }
    new_orders = [(43, 4, "test", 3, 0, 9, 2.0), (51, 5, "train", 1, 0, 9, None)]
    second_batch = {
        "basket_orders": first_batch["basket_orders"] + new_orders,
        "products": [(p, None, 9, 9) for p in (2, 3, 10, 15, 20, 21)],
        "train_lines": [(51, 2, 1, 0)],
    }
    output_dir = str(tmp_path / "statistics")
    lines = first_batch["prior_lines"]
    build_history(spark, write_tables(tmp_path / "start", **first_batch), output_dir)
    for i, shop in enumerate([first_batch, second_batch]):
        batch_dir = write_tables(tmp_path / f"batch{i}", **shop | {"prior_lines": []})
        full_history_dir = write_tables(
            tmp_path / f"whole{i}", **shop | {"prior_lines": lines}
        )
        result = roll_history_forward(spark, batch_dir, output_dir)
        assert_tables_equal(
            result, run_sql_definition(full_history_dir, "roll_history_forward")
        )
        lines = lines + shop["train_lines"]
        rebuild_dir = write_tables(
            tmp_path / f"all{i}", **shop | {"prior_lines": lines}
        )
        assert_statistics(spark, output_dir, rebuild_dir)
    for job in product_stats, stream_product_stats, matrix.test_features:
        actual = job(spark, Inputs(batch_dir, statistics=output_dir))
        assert_tables_equal(actual, run_sql_definition(rebuild_dir, job.__name__))


def test_deferred_batch_is_immediately_visible_and_survives_interrupted_rewrite(
    spark, larger_sample, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_move = workspace._move

    def read_volumes():
        return compute_user_volumes(
            read_statistics(spark, output_dir, "user_product_stats")
        )

    def sum_items(df):
        return df.agg({"total_items": "sum"}).first()[0]

    def fail_on_user_stats_move(session, source, target):
        if target.endswith("/user_stats"):
            raise InterruptedError
        original_move(session, source, target)

    build_history(spark, larger_sample, output_dir)
    assert "Exchange" not in get_physical_plan(read_volumes())
    total_before = sum_items(read_volumes())
    expected = run_sql_definition(larger_sample, "roll_history_forward")
    result = roll_history_forward(spark, larger_sample, output_dir, defer_rewrite=True)
    assert_tables_equal(result, expected)
    total_after = sum_items(result)
    assert (
        get_physical_plan(read_volumes()).count("Exchange") == 1
        and sum_items(read_volumes()) == total_after
    )
    assert (
        sum_items(spark.read.parquet(f"{output_dir}/user_stats"))
        == total_before
        < total_after
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workspace, "_move", fail_on_user_stats_move)
        roll_history_forward(spark, larger_sample, output_dir)
    assert not (tmp_path / "user_stats").exists()
    assert_tables_equal(
        roll_history_forward(spark, larger_sample, output_dir), expected
    )
    assert (
        sum_items(spark.read.parquet(f"{output_dir}/user_stats"))
        == sum_items(read_volumes())
        == total_after
    )
    assert (
        "Exchange" not in get_physical_plan(read_volumes())
        and not spark.catalog.listTables()
    )


def test_quarantine_lists_all_rule_violations_per_row(spark, tmp_path):
    shop = TINY_SHOP | {
        "basket_orders": [*TINY_SHOP["basket_orders"], (50, 5, None, 2, 7, 3, None)],
        "prior_lines": [
            *TINY_SHOP["prior_lines"],
            (99, 98, 0, 1),
            (99, 98, 1, 1),
            (50, 2, 1, 2),
        ],
    }
    validate_history(spark, write_tables(tmp_path / "in", **shop), str(tmp_path))

    def read_quarantine(table):
        return spark.read.parquet(f"{tmp_path}/quarantine/{table}")

    order_violations = ["bad_eval_set", "bad_dow", "bad_gap"]
    assert_rows_equal(
        read_quarantine("basket_orders"),
        [(50, 5, None, 2, 7, 3, None, order_violations)],
    )
    key_violations = ["unknown_order", "unknown_product", "repeated_pair"]
    expected_lines = [
        (99, 98, 0, 1, [*key_violations, "bad_position"]),
        (99, 98, 1, 1, key_violations),
        (50, 2, 1, 2, ["wrong_eval_set", "bad_flag"]),
    ]
    assert_rows_equal(read_quarantine("prior_lines"), expected_lines)
    assert_rows_equal(read_quarantine("train_lines"), [])
