-- Sales and distinct counts per aisle, department and shop.
SELECT ['aisle', 'department', NULL, 'all'][grouping(department_id, aisle_id) + 1] AS grain,
       department_id, aisle_id, count(*) AS n_lines, sum(reordered)::BIGINT AS reorders,
       reorders / n_lines AS reorder_rate, count(DISTINCT product_id) AS n_products,
       count(DISTINCT order_id) AS n_baskets, count(DISTINCT user_id) AS n_buyers
FROM prior_lines JOIN products USING (product_id) LEFT JOIN basket_orders USING (order_id)
GROUP BY ROLLUP (department_id, aisle_id) HAVING count(*) > 0
