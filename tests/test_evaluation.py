"""Tests for basket selection and metrics, checked against hand-computed and brute-force results."""

import math
from itertools import product

import numpy as np
import pytest
from cartcast.evaluation.bootstrap import bootstrap_f1_interval
from cartcast.evaluation.calibration import (
    calibrate,
    isotonic_calibration,
    load_calibration,
)
from cartcast.evaluation.per_order import basket_rule_comparison
from cartcast.evaluation.ranking import (
    approx_auc_by_aisle,
    compute_binned_auc,
    score_auc,
)
from cartcast.evaluation.thresholds import threshold_sweep
from tests.support import (
    assert_rows_equal,
    auc,
    run_sql_definition,
    to_sorted_rows,
    run_sql,
    session_settings,
)


def expected_f1_by_convolution(probs, k):
    """Compute expected F1 from the purchase count distributions inside and outside the basket."""

    def compute_count_pmf(item_probs):
        pmf = np.ones(1)
        for p in item_probs:
            pmf = np.convolve(pmf, [1 - p, p])
        return pmf

    tp_pmf = compute_count_pmf(probs[:k])
    fn_pmf = compute_count_pmf(probs[k:])
    if k == 0:
        return fn_pmf[0]
    tp = np.arange(len(tp_pmf))[:, None]
    return tp_pmf @ (2 * tp / (k + tp + np.arange(len(fn_pmf)))) @ fn_pmf


def best_basket_size(probs):
    f1_by_size = [expected_f1_by_convolution(probs, k) for k in range(len(probs) + 1)]
    return next(k for k, f1 in enumerate(f1_by_size) if f1 >= max(f1_by_size) - 1e-9)


def test_score_equal_to_threshold_is_predicted_negative(spark, tiny):
    expected = [
        (0.01, 2, 1, 0, 2 / 3, 1.0, 0.8, True),
        (0.02, 2, 1, 0, 2 / 3, 1.0, 0.8, False),
        (0.22, 1, 0, 1, 1.0, 0.5, 2 / 3, False),
        (0.95, 0, 0, 2, None, 0.0, None, False),
    ]
    assert_rows_equal(threshold_sweep(spark, tiny, [0.95, 0.22, 0.02, 0.01]), expected)


def test_auc_counts_ties_as_half(spark, tiny):
    assert_rows_equal(score_auc(spark, tiny), [(2, 2, 0.875, 1, 0.75)])


@pytest.mark.parametrize("tables", ["sample", "lopsided"])
def test_basket_rules_are_evaluated_per_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = to_sorted_rows(run_sql_definition(data_dir, "labelled_scores"))
    train_orders = run_sql(
        data_dir, "SELECT order_id FROM basket_orders WHERE eval_set = 'train'"
    )
    counts = {"threshold": [], "expected_size": [], "expected_f1": []}
    for (order_id,) in to_sorted_rows(train_orders):
        ranked = sorted(
            (-min(max(s, 0), 1), p, label) for o, p, s, label in pairs if o == order_id
        )
        probs, labels = [-row[0] for row in ranked], [row[2] for row in ranked]
        sizes = (
            sum(prob > 0.22 for prob in probs),
            math.ceil(sum(probs) - 0.5),
            best_basket_size(probs),
        )
        for rule, size in zip(counts, sizes):
            counts[rule].append(
                (sum(labels[:size]), size - sum(labels[:size]), sum(labels[size:]))
            )

    def f1(tp, fp, fn):
        return 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 1

    totals = {
        rule: np.sum(order_counts, axis=0) for rule, order_counts in counts.items()
    }
    expected = [
        (r, *t, f1(*t), np.mean([f1(*o) for o in counts[r]])) for r, t in totals.items()
    ]
    assert_rows_equal(basket_rule_comparison(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["larger_sample", "lopsided"])
def test_calibration_matches_pool_adjacent_violators(
    spark, request, as_if_large, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql_definition(data_dir, "labelled_scores").to_pandas()
    counts = pairs.groupby("score").bought.agg(["size", "sum"])
    pools = []
    for size, positives in counts.to_numpy():
        pools.append(np.array([size, positives, 1]))
        while (
            len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]
        ):
            pools.append(pools.pop() + pools.pop())
    rates = [
        positives / size for size, positives, n_scores in pools for _ in range(n_scores)
    ]
    result = isotonic_calibration(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result, list(zip(counts.index, counts["size"], counts["sum"], rates))
    )

    out_of_range_df = spark.sql("SELECT explode(array(double('-inf'), 9D)) AS score")
    calibrated_df = calibrate(out_of_range_df, load_calibration(str(tmp_path)))
    assert_rows_equal(calibrated_df.select("calibrated"), [(rates[0],), (rates[-1],)])


@pytest.mark.parametrize("tables", ["larger_sample", "lopsided"])
def test_approx_auc_by_aisle_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql_definition(data_dir, "labelled_scores").to_pandas()
    catalogue = run_sql(data_dir, "FROM products").to_pandas()
    aisles = dict(list(pairs.merge(catalogue).groupby("aisle_id")))
    rows = approx_auc_by_aisle(spark, data_dir).collect()
    assert sorted(row.aisle_id for row in rows) == sorted(aisles)
    for aisle_id, positives, negatives, estimate in rows:
        aisle = aisles[aisle_id]
        assert (positives, negatives) == (aisle.bought.sum(), (~aisle.bought).sum())
        if positives and negatives:
            assert estimate == pytest.approx(auc(aisle.bought, aisle.score), abs=0.005)
        else:
            assert estimate is None


def test_binned_auc_is_exact_when_scores_fall_in_one_bin(spark):
    scores_df = spark.range(200).selectExpr(
        "id % 2 AS shelf",
        "if(id % 2 = 0, 0.5 + id * 1e-12, 5D + id) AS score",
        "int(id > 99) AS label",
    )
    assert_rows_equal(
        compute_binned_auc(scores_df, "shelf", 0.005),
        [(0, 50, 50, 1.0), (1, 50, 50, 1.0)],
    )


def test_bootstrap_interval_matches_numpy_resampling_and_is_deterministic(
    spark, larger_sample
):
    pairs = run_sql_definition(larger_sample, "labelled_scores").to_pandas()
    result = to_sorted_rows(bootstrap_f1_interval(spark, larger_sample))
    assert [row[0] for row in result] == [0.01, 0.22, 0.25]
    for threshold, n_orders, f1, low, high in result:
        predicted = pairs.score > threshold
        tp = (predicted & pairs.bought).groupby(pairs.order_id).sum().to_numpy()
        denominators = (
            (predicted * 1 + pairs.bought).groupby(pairs.order_id).sum().to_numpy()
        )
        resamples = np.random.default_rng(0).integers(len(tp), size=(5000, len(tp)))
        bounds = np.percentile(
            2 * tp[resamples].sum(axis=1) / denominators[resamples].sum(axis=1),
            [2.5, 97.5],
        )
        assert (n_orders, f1) == (
            len(tp),
            pytest.approx(2 * tp.sum() / denominators.sum()),
        )
        assert [low, high] == pytest.approx(bounds, abs=0.1 * np.ptp(bounds))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert to_sorted_rows(bootstrap_f1_interval(spark, larger_sample)) == result
