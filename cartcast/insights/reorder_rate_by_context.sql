-- The reorder rate at each value of five columns.
-- uses: enriched_prior_lines
SELECT dimension, context_value, count(*) AS n_lines, count(DISTINCT order_id) AS n_baskets,
       sum(reordered)::BIGINT AS reorders, reorders / n_lines AS reorder_rate
FROM enriched_prior_lines UNPIVOT (context_value FOR dimension IN (
    order_dow, order_hour_of_day, order_number, days_since_prior_order, add_to_cart_order
))
WHERE user_id IS NOT NULL GROUP BY dimension, context_value
