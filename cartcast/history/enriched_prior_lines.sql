-- Every past line beside its order, if that is known.
-- uses: orders_with_null_gaps
SELECT l.order_id, product_id, add_to_cart_order, reordered, user_id, eval_set, order_number,
       order_dow, order_hour_of_day, gap AS days_since_prior_order
FROM prior_lines l LEFT JOIN orders_with_null_gaps o ON o.order_id = l.order_id
