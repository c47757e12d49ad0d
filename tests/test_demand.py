"""Tests for demand forecasts, checked against a Poisson binomial PMF built by convolution."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cartcast.operators.success_counts import success_quantiles
from cartcast.plans.demand import forecast_reorder_demand
from tests.slow_trees import ReferenceTreeScorer, chance
from tests.support import assert_rows_equal


def quantile(probabilities, coverage):
    pmf = [1.0]
    for p in probabilities:
        pmf = np.convolve(pmf, [1 - p, p])
    return int(np.cumsum(pmf).searchsorted(coverage))


def test_forecast_matches_reference_scorer(spark, lopsided):
    scorer = ReferenceTreeScorer(lopsided)
    probs_by_product = defaultdict(list)
    for row, margin in scorer.scored(scorer.test, "b"):
        probs_by_product[row["product_id"]].append(chance(margin))
    expected = [
        (
            product_id,
            len(p),
            (p > 0.1).sum(),
            p.sum(),
            np.sqrt(p @ (1 - p)),
            quantile(p, 0.8),
        )
        for product_id, p in zip(
            probs_by_product, map(np.array, probs_by_product.values())
        )
    ]
    assert_rows_equal(forecast_reorder_demand(spark, lopsided, "b", 0.1, 0.8), expected)


@pytest.mark.parametrize("coverage", [0.75, 0.999999])
def test_quantiles_handle_skew_zero_or_one_probabilities_and_ties(
    spark, as_if_large, coverage
):
    rng = np.random.default_rng(0)
    probs = {0: rng.random(12_000) ** 3, 1: [1.0] * 90, 2: [0.0] * 90, 3: [0.5, 0.5]}
    probs |= {key: rng.random(key) for key in range(4, 60)}
    pdf = pd.DataFrame(
        [(key, p) for key in probs for p in probs[key]], columns=["key", "p"]
    )
    result = success_quantiles(
        spark.createDataFrame(pdf).repartition(11), "key", "p", coverage
    )
    assert_rows_equal(
        result, [(key, quantile(p, coverage)) for key, p in probs.items()]
    )


def test_large_group_of_equal_probabilities_matches_binomial_quantile(spark):
    num_trials = 500_000
    counts = np.arange(1, 500_001)
    log_weights = np.append(
        0, np.cumsum(np.log((num_trials - counts + 1) / counts * 0.3 / 0.7))
    )
    unnormalised_cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
    df = spark.range(num_trials).selectExpr("1 AS key", "0.3D AS p")
    expected = unnormalised_cdf.searchsorted(0.95 * unnormalised_cdf[-1])
    assert_rows_equal(success_quantiles(df, "key", "p", 0.95), [(1, expected)])
    with pytest.raises(ValueError, match="between 0 and 1"):
        success_quantiles(df, "key", "p", 1.0)
