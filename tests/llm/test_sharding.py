"""Tests for k-d tree sharding against a recursive in-memory reference."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from cartcast.llm.jobs import shard_layout
from cartcast.llm.sharding import assign_shards, assign_slots, write_shards
from cartcast.operators.reshape import report
from tests.llm.texts import (
    documents,
    generate_text,
    read_sample_table,
    add_extra_columns,
)
from tests.support import assert_rows_equal, to_pandas


def split(rows, ranges, first_shard, num_shards):
    """Recursively split ``rows`` and return ``(doc_id, shard)`` pairs. Assumes distinct coordinates."""
    if num_shards == 1:
        return [(doc_id, first_shard) for doc_id in rows.doc_id]
    rows = rows.sort_values(
        max("xy", key=lambda axis: np.ptp(rows[axis]) / ranges[axis])
    )
    num_left = num_shards // 2
    is_right = (
        rows.weight.cumsum() - rows.weight / 2
        > num_left / num_shards * rows.weight.sum()
    )
    left_assignments = split(rows[~is_right], ranges, first_shard, num_left)
    return left_assignments + split(
        rows[is_right], ranges, first_shard + num_left, num_shards - num_left
    )


def assert_contiguous_slots(layout):
    for _, slots in layout.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_at_weighted_median_of_widest_dimension(spark, as_if_large):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {"doc_id": range(900), "x": rng.random(900), "y": rng.normal(0, 50, 900)}
    )
    rows["weight"] = rng.integers(1, 200, 900)
    target_bytes = int(rows.weight.sum() / 6.5)
    sharded_df = assign_shards(
        spark.createDataFrame(rows), ["x", "y"], "weight", target_bytes=target_bytes
    )
    ranges = {axis: np.ptp(rows[axis]) for axis in "xy"}
    assert_rows_equal(sharded_df.select("doc_id", "shard"), split(rows, ranges, 0, 7))


def test_colocates_small_groups_and_splits_skewed_group(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    groups = [0] * 1000 + [rng.randint(1, 700) for _ in range(2000)]
    rows = [
        (doc_id, group, "ab"[group % 2], 10 + group % 7)
        for doc_id, group in enumerate(groups)
    ]
    docs_df = report(spark, rows, "doc_id bigint, copy_of int, lang string, size int")
    sharded_df = assign_slots(
        assign_shards(docs_df, ["lang", "size"], "size", 4, group="copy_of")
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    layout = to_pandas(spark.read.parquet(f"{tmp_path}/shards"))
    shard_sizes = layout.groupby("shard")["size"].sum()
    shards_per_group = layout.groupby("copy_of").shard.nunique()
    assert list(shard_sizes) == pytest.approx([layout["size"].sum() / 4] * 4, rel=0.02)
    assert (
        list(shards_per_group.index[shards_per_group > 1]) == [0]
        and len(layout) == 3000
    )
    assert list(layout.divided) == list(layout.copy_of == 0)
    assert_contiguous_slots(layout)


def test_colocates_duplicates_when_shard_balance_allows(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        None,
        "",
        *(generate_text(rng, rng.randint(100, 200)) for _ in range(498)),
    ] * 8
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    layout = to_pandas(shard_layout(spark, str(tmp_path))).sort_values("doc_id")
    assert list(layout.text_crc32) == [
        zlib.crc32((text or "").encode()) for text in texts
    ]
    assert set(layout.law) == {"bytes"} and layout.grown_shard.isna().all()
    assert (
        layout.groupby("text_crc32").shard.nunique().max() == 1
        and not layout.divided.any()
    )
    shard_sizes = layout.groupby("shard")["size"].sum()
    assert list(shard_sizes) == pytest.approx([shard_sizes.sum() / 16] * 16, rel=0.05)


def test_large_group_slightly_past_median_is_not_split(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "greatest(id, 509) AS x", "1 AS size"
    )
    sharded_df = assign_shards(docs_df, ["x"], "size", 2, group="x")
    assert_rows_equal(
        sharded_df.groupBy("shard", "divided").count(),
        [(0, False, 510), (1, False, 490)],
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, float("nan"), -3),
        (2, float("inf"), 10**12),
    ]
    docs_df = report(
        spark, [*rows, (3, 1.0, 0)], "doc_id bigint, x double, size bigint"
    )
    docs_df = add_extra_columns(
        docs_df, "shard", "slot", "divided", "row", "node", "weight"
    )
    layout = to_pandas(assign_slots(assign_shards(docs_df, ["x", "node"], "size", 3)))
    assert (
        list(layout) == docs_df.columns
        and len(layout) == 5
        and set(layout.row) == {"row"}
    )
    assert (
        layout.shard.between(0, 2).all()
        and layout.shard[layout.doc_id == 1].nunique() == 1
    )
    assert_contiguous_slots(layout)
    assert_rows_equal(
        assign_slots(assign_shards(docs_df.limit(0), ["x"], "size", 2)), []
    )


def test_job_balances_shards_on_sample_corpus(spark, larger_sample):
    layout = to_pandas(shard_layout(spark, larger_sample))
    layout = layout.merge(
        read_sample_table(larger_sample, "documents"), how="outer", validate="1:1"
    )
    assert list(layout["size"]) == [len(text.encode()) + 1 for text in layout.text]
    shard_sizes = layout.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert abs(shard_sizes - shard_sizes.mean()).max() < layout["size"].max()
    assert_contiguous_slots(layout)
