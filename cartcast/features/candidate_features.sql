-- Every feature, and the label, of the candidates of 'train' and 'test' orders.
-- uses: product_stats, user_stats, user_product_stats
SELECT o.order_id, up.product_id,
       u.nb_orders AS user_total_orders, u.total_items AS user_total_items, u.total_distinct_items,
       u.average_days_between_orders AS user_average_days_between_orders,
       u.average_basket AS user_average_basket,
       o.order_hour_of_day, o.gap AS days_since_prior_order,
       o.gap / nullif(u.average_days_between_orders, 0) AS days_since_ratio,
       p.aisle_id, p.department_id, p.orders AS product_orders, p.reorders AS product_reorders,
       p.reorder_rate AS product_reorder_rate,
       up.nb_orders AS UP_orders, up.nb_orders / u.nb_orders AS UP_orders_ratio,
       up.sum_pos_in_cart / up.nb_orders AS UP_average_pos_in_cart,
       up.nb_orders / u.nb_orders AS UP_reorder_rate,
       u.nb_orders - latest.order_number AS UP_orders_since_last,
       least(abs(o.order_hour_of_day - latest.order_hour_of_day),
             24 - abs(o.order_hour_of_day - latest.order_hour_of_day)) AS UP_delta_hour_vs_last,
       EXISTS (
           FROM train_lines t WHERE t.order_id = o.order_id AND t.product_id = up.product_id
       )::INT AS label,
       o.eval_set, o.order_dow AS dow,
       (o.order_dow = latest.order_dow)::INT AS UP_same_dow_as_last_order
FROM orders_with_null_gaps o
JOIN user_stats u ON u.user_id = o.user_id
JOIN user_product_stats up ON up.user_id = o.user_id
JOIN basket_orders latest ON latest.order_id = up.last_order_id
LEFT JOIN product_stats p ON p.product_id = up.product_id
WHERE o.eval_set IN ('train', 'test')
