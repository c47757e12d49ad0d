-- Volume, product set and rhythm of every user with past lines.
-- uses: orders_with_null_gaps
SELECT *, total_items / nb_orders AS average_basket
FROM (
    SELECT user_id, count(*) AS total_items, list_sort(list(DISTINCT product_id)) AS all_products,
           count(DISTINCT product_id) AS total_distinct_items
    FROM prior_lines JOIN basket_orders USING (order_id) GROUP BY user_id
) JOIN (
    SELECT user_id, avg(gap) AS average_days_between_orders, count(*) AS nb_orders
    FROM orders_with_null_gaps GROUP BY user_id
) USING (user_id)
