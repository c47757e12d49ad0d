-- Each user's orders that have past lines, numbered.
SELECT order_id, user_id, count(*) OVER (PARTITION BY user_id) AS baskets,
       row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS basket_no
FROM basket_orders WHERE order_id IN (SELECT order_id FROM prior_lines)
