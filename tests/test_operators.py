"""Tests for the generic operators: exact results and balanced partitions under key skew."""

import random

import pytest
from pyspark.sql import functions as F

from cartcast.operators.combinations import explode_and_repartition
from cartcast.operators.graph import connected_components
from cartcast.operators.joins import KeySalter, broadcast_if_small, salted_join
from cartcast.operators.ranking import top_k
from cartcast.operators.scans import detect_hot_keys, add_window_columns
from cartcast.operators.set_similarity import PrefixFilterSearch, find_nearest_sets
from tests.support import (
    assert_nearest_neighbours,
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    to_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 900 rows: half have the hot key 0, and every other key has five rows."""
    key_expr = "if(id % 2 = 0, 0, 1 + id div 10) AS key"
    return spark.range(900).selectExpr(key_expr, "id", "id % 7 AS x")


@pytest.mark.parametrize("slicing", ["all", "none", "hot"])
def test_add_window_columns_matches_native_window_functions(
    spark, skewed, as_if_large, slicing
):
    is_hot = {"all": True, "none": False, "hot": detect_hot_keys(skewed, "key")}[
        slicing
    ]
    actual_df = add_window_columns(
        skewed,
        ["key"],
        ["id"],
        sums={"s": "x"},
        first={"f": "x"},
        following={"n": "x"},
        hot=is_hot,
    )
    expected_df = skewed.selectExpr(
        "*",
        "sum(x) OVER (PARTITION BY key ORDER BY id) AS s",
        "sum(x) OVER (PARTITION BY key) AS s_total",
        "first(x) OVER (PARTITION BY key ORDER BY id) AS f",
        "lead(x) OVER (PARTITION BY key ORDER BY id) AS n",
    )
    assert_tables_equal(actual_df, expected_df)


def test_detect_hot_keys_flags_only_oversized_keys(skewed, as_if_large):
    assert_rows_equal(
        skewed.where(detect_hot_keys(skewed, "key")).select("key").distinct(), [(0,)]
    )
    assert detect_hot_keys(skewed.where("key > 0"), "key") is False


def test_salting_splits_and_replicates_only_hot_key(spark, skewed):
    salter = KeySalter(skewed, "key", "id")
    assert salter.dealt().groupBy(salter.keys).count().where("count >= 100").isEmpty()
    replica_counts_df = salter.copied(spark.range(3).toDF("key")).groupBy("key").count()
    assert_rows_equal(replica_counts_df, [(0, 8), (1, 1), (2, 1)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right_df = spark.range(40).selectExpr("id div 2 - 3 AS key", "id AS y")
    assert_tables_equal(
        salted_join(skewed, right_df, "key", "id", how),
        skewed.join(right_df, "key", how),
    )


@pytest.mark.parametrize("knows_size", [True, False])
@pytest.mark.parametrize(("size", "is_broadcast"), [(7, True), (8, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, skewed, as_if_large, size, is_broadcast, knows_size
):
    lookup_df = broadcast_if_small(
        spark.range(size).toDF("key"), size if knows_size else None
    )
    assert (
        "Broadcast" in get_physical_plan(skewed.join(lookup_df, "key"))
    ) == is_broadcast


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "2, Partial" in get_physical_plan(top_k(skewed, ["key"], ["id"], 2))


def test_explode_distributes_large_array_across_partitions(spark):
    exploded_df = explode_and_repartition(
        spark.sql("SELECT sequence(11, 5010) AS items"), "items"
    )
    assert to_sorted_rows(exploded_df.select("place", "item")) == [
        (i, i + 10) for i in range(1, 5001)
    ]
    partition_counts = exploded_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1000


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    node_ids = random.Random(0).sample(range(-(2**40), 2**40), 700)
    chain = node_ids[:400]
    star = node_ids[400:690]
    cycle = node_ids[690:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (cycle[1], cycle[0])]
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert_rows_equal(
        components_df,
        [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes],
    )


@pytest.mark.parametrize(
    ("k", "min_similarity", "min_size"), [(5, 0.3, 5), (2, 0.5, 1)]
)
def test_nearest_sets_with_duplicates_and_near_duplicates(
    spark, as_if_large, k, min_similarity, min_size
):
    rng = random.Random(0)
    sets = [set(range(6))] * 40 + [{*range(3, 12), 100 + i} for i in range(40)]
    sets += [
        {int(25 * rng.random() ** 2) for _ in range(rng.randint(1, 16))}
        for _ in range(150)
    ]
    rows = [(i, token) for i, tokens in enumerate(sets) for token in tokens]
    members_df = spark.createDataFrame(rows, "id long, token long")
    neighbours_df = find_nearest_sets(members_df, k, min_similarity, min_size)
    eligible_sets = {
        i: tokens for i, tokens in enumerate(sets) if len(tokens) >= min_size
    }
    assert_nearest_neighbours(neighbours_df, eligible_sets, k, min_similarity)


def make_near_duplicate_sets(num_sets):
    """Return token lists with one to three unique tokens followed by seven of eight shared tokens."""
    unique_tokens = (
        [-(3 * i + n + 1) for n in range(1 + i % 3)] for i in range(num_sets)
    )
    return [
        [*tokens, *(t for t in range(8) if t != i % 8)]
        for i, tokens in enumerate(unique_tokens)
    ]


def test_candidate_pairs_grow_linearly_with_near_duplicates(spark):
    def count_candidate_pairs(num_sets):
        rows = list(enumerate(make_near_duplicate_sets(num_sets)))
        sets_df = spark.createDataFrame(rows, "id long, tokens array<long>")
        return sum(
            pairs_df.count()
            for pairs_df in PrefixFilterSearch.of(sets_df, 5, 0.3, 5).candidates()
        )

    assert count_candidate_pairs(20_000) < 11 * count_candidate_pairs(2_000)


def test_pruning_near_duplicates_preserves_nearest_neighbours(spark):
    sets = dict(
        enumerate(
            map(
                set,
                [
                    *make_near_duplicate_sets(300),
                    range(8),
                    range(2, 7),
                    [-1, -4, 0, 1, 2],
                ],
            )
        )
    )
    rows = [(i, token) for i, tokens in sets.items() for token in tokens]
    neighbours_df = find_nearest_sets(
        spark.createDataFrame(rows, "id long, token long"), 5, 0.3, 5
    )
    assert_nearest_neighbours(neighbours_df, sets, 5, 0.3)


def test_nearest_sets_with_widely_varying_sizes(spark):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(2 * size), size))
        for size in [6, 60, 150, 250, 300, 30_000] * 4
    ]
    rows = [(i, sorted(tokens)) for i, tokens in enumerate(sets)]
    sets_df = spark.createDataFrame(rows, "id long, tokens array<long>")
    neighbours_df = find_nearest_sets(
        sets_df.selectExpr("id", "explode(tokens) AS token"), 5, 0.25
    )
    assert_nearest_neighbours(neighbours_df, dict(enumerate(sets)), 5, 0.25)


def test_candidate_pairs_are_bounded_when_frequent_tokens_make_most_sets_similar(spark):
    rng = random.Random(0)
    sets = {i: set(rng.sample(range(18), 6)) for i in range(1500)}
    rows = [(i, sorted(tokens)) for i, tokens in sets.items()]
    sets_df = spark.createDataFrame(rows, "id long, tokens array<long>")
    num_pairs = sum(
        pairs_df.count()
        for pairs_df in PrefixFilterSearch.of(sets_df, 5, 0.3, 5).candidates()
    )
    # The prefix filter indexes each set by four of its six tokens.
    assert num_pairs <= 4 * 5 * len(sets)
    neighbours_df = find_nearest_sets(
        sets_df.selectExpr("id", "explode(tokens) AS token"), 5, 0.3, 5
    )
    assert_nearest_neighbours(neighbours_df, sets, 5, 0.3)
