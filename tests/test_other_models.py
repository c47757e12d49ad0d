"""Tests for the logistic regression, order-level and latent-factor models."""

import numpy as np
import pytest

from cartcast.limits import BROADCAST_ROWS, GROUP_ROWS
from cartcast.models.embeddings import product_embeddings
from cartcast.models.logistic import logistic_reorder_model
from cartcast.models.order_level import basket_size_model, no_reorder_model
from cartcast.models.recommender import top_k_new_products, recommend_new_products
from tests.shops import TINY_SHOP, generate_skewed_shop
from tests.support import (
    assert_rows_equal,
    auc,
    run_sql_definition,
    to_pandas,
    to_sorted_rows,
    run_sql,
    get_sample_tables_dir,
    session_settings,
    write_tables,
)

PRIOR_PURCHASES_SQL = """
    SELECT DISTINCT user_id, product_id
    FROM prior_lines JOIN basket_orders USING (order_id) JOIN products USING (product_id)
"""
NEXT_PURCHASES_SQL = """
    SELECT user_id, product_id FROM train_lines JOIN basket_orders USING (order_id)
    WHERE eval_set = 'train'
"""


def design_matrix(features):
    columns = [
        np.ones(len(features)),
        features.UP_orders_ratio,
        np.log(features.UP_orders),
        np.log(features.UP_orders_since_last.clip(lower=1)),
        features.product_reorder_rate,
        features.days_since_prior_order / 30,
    ]
    return np.nan_to_num(np.column_stack(columns))


def order_outcomes(data_dir):
    candidates = run_sql_definition(data_dir, "candidate_features").to_pandas()
    return candidates.groupby(
        ["order_id", "eval_set", "user_average_basket"], as_index=False
    ).agg(offered=("label", "size"), repeated=("label", "sum"))


@pytest.mark.parametrize("tables", ["larger_sample", "lopsided"])
def test_logistic_scores_match_newtons_method(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    train = run_sql_definition(data_dir, "train_features").to_pandas()
    x = design_matrix(train)
    weights = np.zeros(6)
    ridge = np.diag([0] + [0.001] * 5)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train.label) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)

    test = run_sql_definition(data_dir, "test_features").to_pandas()
    scored = test.merge(
        to_pandas(logistic_reorder_model(spark, data_dir, str(tmp_path))), how="outer"
    )
    expected = 1 / (1 + np.exp(-design_matrix(scored) @ weights))
    np.testing.assert_allclose(scored.pred, expected, rtol=1e-8)
    saved_weights = [
        row.weight for row in spark.read.parquet(f"{tmp_path}/weights").collect()
    ]
    np.testing.assert_allclose(saved_weights, weights, atol=1e-8)


def test_logistic_model_returns_no_rows_without_both_classes(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TINY_SHOP | {"train_lines": []})
    assert_rows_equal(logistic_reorder_model(spark, data_dir), [])


def test_no_reorder_model_beats_basket_size_baseline(spark):
    # Only about 5% of orders have no reorders, so a stable AUC requires the largest sample.
    data_dir = get_sample_tables_dir("sf0.1")
    outcomes = order_outcomes(data_dir)
    scored = to_pandas(no_reorder_model(spark, data_dir)).merge(outcomes)
    labelled = scored[scored.eval_set == "train"]
    holdout = scored[scored.held_out]
    assert len(scored) == len(outcomes) and scored.pred.between(0, 1).all()
    assert (labelled.no_reorder == (labelled.repeated == 0)).all()
    assert scored.no_reorder.count() == len(labelled) and set(holdout.eval_set) == {
        "train"
    }
    assert auc(holdout.no_reorder, holdout.pred) > auc(
        holdout.no_reorder, -holdout.user_average_basket
    )
    assert holdout.pred.mean() == pytest.approx(holdout.no_reorder.mean(), abs=0.02)


def test_basket_size_model_beats_mean_baseline(spark, larger_sample):
    scored = to_pandas(basket_size_model(spark, larger_sample)).merge(
        order_outcomes(larger_sample)
    )
    labelled = scored[scored.eval_set == "train"]
    holdout = labelled[labelled.held_out]
    train = labelled[~labelled.held_out]
    assert (scored.candidates == scored.offered).all() and scored.pred.between(
        0, scored.offered
    ).all()
    assert (labelled.reordered_items == labelled.repeated).all()
    assert 0.15 < labelled.held_out.mean() < 0.25
    baseline_error = np.linalg.norm(holdout.repeated - train.repeated.mean())
    assert np.linalg.norm(holdout.repeated - holdout.pred) < 0.85 * baseline_error


@pytest.mark.parametrize("job", [no_reorder_model, basket_size_model])
def test_holdout_labels_do_not_leak_into_predictions(spark, lopsided, tmp_path, job):
    original = to_pandas(job(spark, lopsided))
    holdout_ids = set(original.order_id[original.held_out])
    shop = generate_skewed_shop()
    shop["train_lines"] = [
        line for line in shop["train_lines"] if line[0] not in holdout_ids
    ]
    merged = original.merge(
        to_pandas(job(spark, write_tables(tmp_path, **shop))), on="order_id"
    )
    assert holdout_ids and np.isfinite(original.pred).all()
    np.testing.assert_allclose(merged.pred_x, merged.pred_y, rtol=1e-6)


@pytest.mark.parametrize("job", [no_reorder_model, basket_size_model])
def test_order_models_handle_tiny_dataset(spark, tiny, job):
    scored = to_pandas(job(spark, tiny, val_size=0))
    assert len(scored) == 4 and (scored.pred >= 0).all()


@pytest.mark.parametrize("block", [GROUP_ROWS.default, 400])
def test_pruned_top_k_search_matches_brute_force(spark, block):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 4)) * rng.random((3000, 1)) ** 3
    ids_by_norm_desc = np.argsort(-np.linalg.norm(vectors, axis=1))
    users = [
        (
            user_id,
            ids_by_norm_desc[:num_purchased].tolist(),
            rng.normal(size=4).tolist(),
        )
        for user_id, num_purchased in enumerate([1, 5, 40, 1500, 2998, 3000])
    ]
    expected = [
        (user_id, rank, int(p), vectors[p] @ user_vector)
        for user_id, purchased, user_vector in users
        for rank, p in enumerate(
            np.setdiff1d(np.argsort(-vectors @ user_vector), purchased, True)[:5], 1
        )
    ]
    products = spark.createDataFrame(
        enumerate(vectors.tolist()), ["product_id", "vector"]
    )
    users = spark.createDataFrame(
        users, "user_id long, products array<long>, vector array<double>"
    )
    with session_settings(spark, {GROUP_ROWS.setting: block}):
        assert_rows_equal(top_k_new_products(users, products, k=5), expected)


def test_raises_when_user_count_exceeds_max_ids(spark, tiny, monkeypatch):
    monkeypatch.setattr("cartcast.models.factors.MAX_IDS", 3)
    with pytest.raises(ValueError, match="more than 3 users"):
        recommend_new_products(spark, tiny)


def test_recommendations_beat_popularity_baseline(spark, larger_sample, tmp_path):
    recommendations = to_pandas(
        recommend_new_products(spark, larger_sample, str(tmp_path))
    )
    prior_purchases = run_sql(larger_sample, PRIOR_PURCHASES_SQL).to_pandas()
    ids_by_popularity = (
        prior_purchases.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (user_id, product_id)
        for user_id, purchased in prior_purchases.groupby("user_id").product_id
        for product_id in ids_by_popularity.difference(purchased, sort=False)[:10]
    }
    recommended_pairs = set(zip(recommendations.user_id, recommendations.product_id))
    next_purchases = set(to_sorted_rows(run_sql(larger_sample, NEXT_PURCHASES_SQL)))
    assert len(recommended_pairs & next_purchases) > len(
        baseline_pairs & next_purchases
    )
    assert (
        len({user_id for user_id, _ in recommended_pairs - baseline_pairs})
        > 0.9 * prior_purchases.user_id.nunique()
    )
    expected_report = [
        ("tastes", len(recommended_pairs), len(recommended_pairs & next_purchases)),
        ("most_buyers", len(baseline_pairs), len(baseline_pairs & next_purchases)),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/hit_report"), expected_report)


def test_recommendations_fill_top_k_with_unpurchased_products(
    spark, lopsided, as_if_large
):
    prior_purchases = run_sql(lopsided, PRIOR_PURCHASES_SQL).to_pandas()
    recs = to_pandas(recommend_new_products(spark, lopsided)).sort_values("list_rank")
    for user_id, purchased in prior_purchases.groupby("user_id").product_id:
        eligible = set(prior_purchases.product_id) - set(purchased)
        user_recs = recs[recs.user_id == user_id]
        assert list(user_recs.list_rank) == list(range(1, min(10, len(eligible)) + 1))
        assert user_recs.product_id.is_unique and set(user_recs.product_id) <= eligible
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_embeddings_recover_synthetic_clusters_regardless_of_broadcast_limit(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    lines = [
        (2**40 + order, 2**35 * (order % 4) + int(product), 1, 0)
        for order in range(800)
        for product in rng.integers(30, size=5)
    ]
    data_dir = write_tables(tmp_path, prior_lines=[*lines, (1, -1, 1, 0)])
    embeddings_df = product_embeddings(spark, data_dir)
    with session_settings(spark, {BROADCAST_ROWS.setting: 50}):
        assert_rows_equal(
            product_embeddings(spark, data_dir), to_sorted_rows(embeddings_df)
        )
    embeddings = to_pandas(embeddings_df).sort_values("product_id")
    assert (
        len(embeddings) == 121
        and embeddings.n_baskets.sum() == len({line[:2] for line in lines}) + 1
    )
    vectors = np.stack(embeddings.embedding)[1:]
    clusters = embeddings.product_id.to_numpy()[1:] // 2**35
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, rtol=1e-6)
    neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (clusters[neighbours] == clusters[:, None]).mean() > 0.95
