-- Past lines whose reordered flag differs from what the history implies.
SELECT order_id, product_id, user_id, expected, count(*) AS wrong_lines
FROM (
    SELECT *,
           (order_number > min(order_number) OVER (PARTITION BY user_id, product_id))::INT
               AS expected
    FROM prior_lines JOIN basket_orders USING (order_id)
)
WHERE reordered <> expected GROUP BY ALL
