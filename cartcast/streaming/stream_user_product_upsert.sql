-- User-product statistics over past lines and the whole feed.
SELECT user_id, product_id, count(*) AS nb_orders,
       sum(add_to_cart_order)::BIGINT AS sum_pos_in_cart,
       max(order_number) AS last_order_number,
       last(order_id ORDER BY order_number, order_id) AS last_order_id
FROM (
    FROM prior_lines JOIN basket_orders USING (order_id)
    UNION ALL BY NAME SELECT DISTINCT * FROM line_feed
)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
