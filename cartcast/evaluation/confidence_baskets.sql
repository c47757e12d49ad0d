-- The products logged above 0.25, as text per order.
SELECT order_id, coalesce(string_agg(product_id, ' ' ORDER BY product_id), 'None') AS products
FROM (SELECT order_id FROM basket_orders WHERE eval_set = 'test')
FULL JOIN (
    SELECT DISTINCT order_id, product_id FROM score_log WHERE pred > 0.25e0 AND NOT isnan(pred)
) USING (order_id)
GROUP BY ALL
