-- User totals rebuilt from past and labelled lines together.
SELECT user_id, count(*) AS total_items, count(DISTINCT product_id) AS total_distinct_items,
       count(*) FILTER (is_new) AS added_items,
       total_distinct_items - count(DISTINCT product_id) FILTER (NOT is_new) AS added_products,
       count(*) / max(nb_orders) AS average_basket
FROM (SELECT *, false AS is_new FROM prior_lines UNION ALL SELECT *, true FROM train_lines)
JOIN (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS nb_orders FROM basket_orders
) USING (order_id)
GROUP BY user_id
