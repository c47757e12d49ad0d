-- Sales and reorder rate of every catalogue product.
SELECT product_id, aisle_id, department_id, s.orders, reorders, reorders / s.orders AS reorder_rate
FROM products LEFT JOIN (
    SELECT product_id, count(*) AS orders, sum(reordered)::BIGINT AS reorders
    FROM prior_lines GROUP BY product_id
) s USING (product_id)
