-- Returning buyers and days between purchases per product.
-- uses: order_sequence
SELECT product_id, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (wait IS NOT NULL) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_share, count(wait) AS n_intervals, avg(wait) AS mean_days,
       median(wait) AS median_days
FROM (
    SELECT *,
           day_no - lag(day_no) OVER (PARTITION BY user_id, product_id ORDER BY order_seq) AS wait
    FROM order_sequence
    JOIN (SELECT DISTINCT order_id, product_id FROM prior_lines) USING (order_id)
)
GROUP BY product_id
