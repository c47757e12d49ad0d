-- The highest logged score of each order and product.
SELECT order_id, product_id, max(pred) AS score FROM score_log WHERE NOT isnan(pred) GROUP BY ALL
