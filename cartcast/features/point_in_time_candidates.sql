-- Candidates of every 'prior' order from the orders before it.
-- uses: order_sequence
SELECT c.*, EXISTS (
    FROM prior_lines l WHERE l.order_id = c.order_id AND l.product_id = c.product_id
)::INT AS label
FROM (
    SELECT o.order_id, product_id, o.order_seq, count(*) AS UP_orders,
           count(*) / o.order_seq AS UP_orders_ratio,
           avg(add_to_cart_order) AS UP_average_pos_in_cart,
           o.order_seq - max(e.order_seq) AS UP_orders_since_last
    FROM order_sequence o
    JOIN order_sequence e ON e.user_id = o.user_id AND e.order_seq < o.order_seq
    JOIN prior_lines l ON l.order_id = e.order_id
    WHERE o.eval_set = 'prior' GROUP BY o.order_id, product_id, o.order_seq
) c
