-- The distinct products of each past order, with the number of baskets that hold each.
SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM prior_lines)
