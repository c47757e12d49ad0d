-- Pooled and per-order F1 of three model-free rules.
-- uses: train_features, basket_sequence
WITH picks AS (
    SELECT o.order_id, label, unnest(['all_history', 'last_basket', 'frequent']) AS baseline,
           unnest([true, b.product_id IS NOT NULL, UP_orders_ratio > 0.22e0]) AS picked
    FROM basket_orders o
    LEFT JOIN train_features f ON f.order_id = o.order_id
    LEFT JOIN (
        SELECT DISTINCT user_id, product_id FROM basket_sequence JOIN prior_lines USING (order_id)
        WHERE basket_no = baskets
    ) b ON b.user_id = o.user_id AND b.product_id = f.product_id
    WHERE eval_set = 'train'
)
SELECT baseline, sum(hits)::BIGINT AS tp, sum(extra)::BIGINT AS fp, sum(missed)::BIGINT AS fn,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS micro_f1,
       avg(coalesce(2 * hits / nullif(2 * hits + extra + missed, 0), 1)) AS mean_f1
FROM (
    SELECT baseline, count(*) FILTER (picked AND label = 1) AS hits,
           count(*) FILTER (picked AND label = 0) AS extra,
           count(*) FILTER (NOT picked AND label = 1) AS missed
    FROM picks GROUP BY order_id, baseline
)
GROUP BY baseline
