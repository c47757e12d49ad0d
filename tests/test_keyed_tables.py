"""Tests for keyed tables: idempotent batch upserts and pruned reads on key lookups."""

import pyarrow.parquet as pq
import pytest

from cartcast.limits import BUCKET_ROWS, MAX_PUSHDOWN_KEYS, ROW_GROUP_ROWS
from cartcast.sources.bucketed import get_num_buckets, read_bucketed, write_bucketed
from cartcast.sources.keyed_table import KeyedTable, fingerprint
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    count_scanned_rows,
    session_settings,
)


def open_keyed_table(spark, table_dir):
    return KeyedTable(spark, str(table_dir), ["k"], "k bigint, v int", max_changes=2)


def kinds(table_dir):
    return [path.name.split("-")[1] for path in sorted(table_dir.iterdir())]


def test_upserts_are_idempotent_across_compactions(spark, tmp_path):
    table = open_keyed_table(spark, tmp_path)
    expected = {}
    assert_rows_equal(table.read(), [])
    table.seed(table.read())
    for batch_id in range(6):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 3).selectExpr(
                f"{batch_id} AS v", "id AS k"
            ),
        )
        table.upsert(0, spark.sql("SELECT 0L AS k, -1 AS v"))
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert_rows_equal(table.read(), list(expected.items()))
    assert kinds(tmp_path) == ["snapshot", "changes", "changes"] * 2 + ["snapshot"]


def test_single_key_batches_scan_one_bucket_and_never_rewrite_snapshot(spark, tmp_path):
    with session_settings(spark, {BUCKET_ROWS.setting: 125}):
        open_keyed_table(spark, tmp_path).seed(
            spark.range(1000).selectExpr("id AS k", "0 AS v")
        )
    for batch_id in range(1, 6):
        batch_df = spark.sql(f"SELECT 7 AS k, {batch_id} AS v")
        open_keyed_table(spark, tmp_path).upsert(batch_id, batch_df)
        assert_rows_equal(
            open_keyed_table(spark, tmp_path).rows_matching(batch_df), [(7, batch_id)]
        )
    assert kinds(tmp_path) == [
        "snapshot",
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
    ]
    plan = get_physical_plan(
        open_keyed_table(spark, tmp_path).rows_matching(batch_df), "formatted"
    )
    assert plan.count("EqualTo(k,7)") == 2
    assert_rows_equal(
        open_keyed_table(spark, tmp_path).read(),
        [(k, 5 * (k == 7)) for k in range(1000)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_scanned_rows(
                open_keyed_table(spark, tmp_path).rows_matching(batch_df)
            )
            < 1000 / 6
        )


@pytest.mark.parametrize(
    "rows_per_user", [1, 20], ids=["by Bloom filter", "by dictionary"]
)
def test_row_group_pruning_bounds_scan_when_keys_span_all_buckets(
    spark, tmp_path, rows_per_user
):
    num_users = 60
    row_group_size = 200
    scan_counts = []
    for num_rows in (50_000, 500_000):
        layout_settings = {
            BUCKET_ROWS.setting: num_rows // 8,
            ROW_GROUP_ROWS.setting: row_group_size,
        }
        with session_settings(
            spark, {**layout_settings, "spark.sql.adaptive.enabled": "false"}
        ):
            df = spark.range(num_rows).selectExpr(
                f"id div {rows_per_user} AS user_id", "id AS item"
            )
            table = KeyedTable.seeded(df, f"{tmp_path}/{num_rows}", ["user_id", "item"])
            table.upsert("half", df.where("user_id % 2 = 0"))
            batch_df = spark.range(num_users).selectExpr(
                f"id * {num_rows // rows_per_user // num_users} user_id"
            )
            assert batch_df.selectExpr("pmod(hash(user_id), 8)").distinct().count() == 8
            matched_df = table.rows_matching(batch_df, "user_id")
            scan_counts.append(count_scanned_rows(matched_df))
            assert matched_df.count() == num_users * rows_per_user
    assert (
        scan_counts[1] <= 2 * num_users * row_group_size
        and scan_counts[1] < 2 * scan_counts[0]
    )


@pytest.mark.parametrize("limit, scans", [(100, 2), (100_000, 6)])
def test_large_batch_lookup_returns_same_rows_regardless_of_pushdown_limit(
    spark, tmp_path, limit, scans
):
    table = open_keyed_table(spark, tmp_path)
    table.seed(spark.range(-15_000, 15_000).selectExpr("id AS k", "0 AS v"))
    table.upsert(1, spark.range(0, 20_000, 2).selectExpr("id AS k", "1 AS v"))
    batch_df = spark.range(-15_000, 15_000, 3).selectExpr("nullif(id, 3) AS k")
    expected = [
        (k, int(k >= 0 and k % 2 == 0)) for k in range(-15_000, 15_000, 3) if k != 3
    ]
    with session_settings(
        spark, {MAX_PUSHDOWN_KEYS.setting: limit, ROW_GROUP_ROWS.setting: 10}
    ):
        matched_df = table.rows_matching(batch_df)
        assert get_physical_plan(matched_df).count("FileScan") == scans
        assert_rows_equal(matched_df, expected)
        assert_rows_equal(table.rows_matching(batch_df.limit(0)), [])


def test_bucket_files_are_sorted_and_plain_copy_is_unbucketed(spark, tmp_path):
    table_dir = tmp_path / "the shop's table"
    df = spark.range(500).selectExpr("id % 50 AS k", "-id AS v")
    write_bucketed(df, str(table_dir), ["k", "v"], 4)
    buckets = [pq.read_table(path) for path in table_dir.glob("part-*")]
    assert len(buckets) == 4
    assert all(
        bucket == bucket.sort_by([("k", "ascending"), ("v", "ascending")])
        for bucket in buckets
    )
    bucketed_df = read_bucketed(spark.newSession(), str(table_dir))
    assert "Exchange" not in get_physical_plan(bucketed_df.groupBy("k").count())
    bucketed_df.repartition(3).write.parquet(f"{tmp_path}/copy")
    copy_df = read_bucketed(spark, f"{tmp_path}/copy")
    assert (get_num_buckets(bucketed_df, "k"), get_num_buckets(copy_df, "k")) == (
        4,
        None,
    )
    for df in bucketed_df, copy_df:
        assert_rows_equal(df.groupBy("k").count(), [(k, 10) for k in range(50)])


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    open_keyed_table(spark, tmp_path).seed(spark.sql("SELECT 1 AS k, 1 AS v"))
    uncommitted_writer = spark.sql("SELECT 1 AS k, 9 AS v").write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/00000001-changes-monday-0123abcd")
    table = open_keyed_table(spark, tmp_path)
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert("monday", spark.sql("SELECT 1 AS k, 2 AS v"))
    assert_rows_equal(table.read(), [(1, 2)])


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.range(50)
    assert (
        fingerprint(df)
        == fingerprint(df.repartition(3))
        != fingerprint(spark.range(1, 51))
    )
