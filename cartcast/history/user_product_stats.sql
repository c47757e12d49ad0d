-- Lines, last order and summed cart position of every user and product.
SELECT user_id, product_id, count(*) AS nb_orders,
       last(order_id ORDER BY order_number, order_id) AS last_order_id,
       sum(add_to_cart_order)::BIGINT AS sum_pos_in_cart
FROM prior_lines JOIN basket_orders USING (order_id) GROUP BY user_id, product_id
