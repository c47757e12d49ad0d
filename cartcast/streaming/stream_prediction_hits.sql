-- Daily agreement of the visits with their users' standing baskets.
WITH standing AS (
    SELECT user_id, list(DISTINCT product_id) AS expected
    FROM score_log JOIN basket_orders USING (order_id)
    WHERE pred > 0.22e0 AND NOT isnan(pred) GROUP BY user_id
), visits AS (
    SELECT user_id, order_id, make_timestamp(epoch_us(placed_at))::DATE AS order_day,
           list(DISTINCT product_id) AS bought
    FROM line_feed WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND placed_at IS NOT NULL
    GROUP BY ALL
)
SELECT order_day, count(*) AS n_visits,
       sum(len(list_intersect(bought, coalesce(expected, []))))::BIGINT AS tp,
       sum(coalesce(len(expected), 0))::BIGINT - tp AS fp, sum(len(bought))::BIGINT - tp AS fn,
       tp / nullif(tp + fp, 0) AS "precision", tp / (tp + fn) AS recall
FROM visits LEFT JOIN standing USING (user_id) GROUP BY order_day
