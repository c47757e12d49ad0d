-- Days since each candidate's last purchase, against its usual interval.
-- uses: order_sequence
SELECT *, days_since_last / nullif(mean_days_between, 0) AS overdue_ratio
FROM (
    SELECT o.order_id, product_id, count(*) AS purchases,
           o.day_no - arg_max(e.day_no, e.order_seq) AS days_since_last,
           (arg_max(e.day_no, e.order_seq) - arg_min(e.day_no, e.order_seq))
               / nullif(count(*) - 1, 0) AS mean_days_between
    FROM order_sequence o
    JOIN order_sequence e ON e.user_id = o.user_id AND e.order_seq < o.order_seq
    JOIN (SELECT DISTINCT order_id, product_id FROM prior_lines) l ON l.order_id = e.order_id
    WHERE o.eval_set IN ('train', 'test') GROUP BY o.order_id, product_id, o.day_no
)
