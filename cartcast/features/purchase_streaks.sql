-- Runs of consecutive baskets per user and product.
-- uses: basket_sequence
SELECT user_id, product_id, count(*) AS streaks, max(run_length) AS longest_streak,
       coalesce(max(run_length) FILTER (run_end = baskets), 0) AS current_streak,
       sum(run_length) / (baskets - min(run_start) + 1) AS rate_since_first
FROM (
    SELECT user_id, product_id, baskets, run, count(*) AS run_length,
           min(basket_no) AS run_start, max(basket_no) AS run_end
    FROM (
        SELECT *,
               basket_no - rank() OVER (PARTITION BY user_id, product_id ORDER BY basket_no) AS run
        FROM basket_sequence
        JOIN (SELECT DISTINCT order_id, product_id FROM prior_lines) USING (order_id)
    )
    GROUP BY ALL
)
GROUP BY user_id, product_id, baskets
