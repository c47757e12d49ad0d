-- Each order's place and day in its user's sequence.
-- uses: orders_with_null_gaps
SELECT *, row_number() OVER w AS order_seq, sum(coalesce(gap, 0)) OVER w AS day_no
FROM orders_with_null_gaps
WINDOW w AS (PARTITION BY user_id ORDER BY order_number, order_id)
