-- Purchases per user and aisle, against the shop's.
SELECT user_id, aisle_id, n_lines, n_orders, n_products, reorder_rate,
       n_lines / sum(n_lines) OVER (PARTITION BY user_id) AS user_share,
       user_share / (sum(n_lines) OVER (PARTITION BY aisle_id) / sum(n_lines) OVER ()) AS affinity,
       nb_orders - last_number AS orders_since_last
FROM (
    SELECT user_id, aisle_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT product_id) AS n_products, sum(reordered) / count(*) AS reorder_rate,
           max(order_number) AS last_number
    FROM prior_lines JOIN basket_orders USING (order_id) JOIN products USING (product_id)
    GROUP BY ALL
) JOIN (SELECT user_id, count(*) AS nb_orders FROM basket_orders GROUP BY user_id) USING (user_id)
