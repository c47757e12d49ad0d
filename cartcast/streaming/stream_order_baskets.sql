-- One basket per order in the feed.
SELECT order_id, user_id, placed_at, completed_at, n_lines, coalesce(cart, []) AS products
FROM (
    SELECT order_id, min(user_id) AS user_id, min(placed_at) AS placed_at,
           max(received_at) AS completed_at, count(DISTINCT event_id) AS n_lines
    FROM line_feed GROUP BY order_id
) LEFT JOIN (
    SELECT order_id, list(product_id ORDER BY place, product_id) AS cart
    FROM (SELECT order_id, product_id, min(add_to_cart_order) AS place FROM line_feed GROUP BY ALL)
    WHERE product_id IS NOT NULL GROUP BY order_id
) USING (order_id)
