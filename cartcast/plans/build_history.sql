-- The size and the columns of the input tables and of those built from them.
-- uses: product_stats, user_stats, user_product_stats, enriched_prior_lines
SELECT table_name, row_count,
       len(string_split(column_names, ','))::INT AS column_count, column_names
FROM (VALUES
    ('basket_orders', (SELECT count(*) FROM basket_orders),
     'days_since_prior_order, eval_set, order_dow, order_hour_of_day, order_id, order_number, '
     || 'user_id'),
    ('products', (SELECT count(*) FROM products),
     'aisle_id, department_id, product_id, product_name'),
    ('prior_lines', (SELECT count(*) FROM prior_lines),
     'add_to_cart_order, order_id, product_id, reordered'),
    ('train_lines', (SELECT count(*) FROM train_lines),
     'add_to_cart_order, order_id, product_id, reordered'),
    ('product_stats', (SELECT count(*) FROM product_stats),
     'aisle_id, department_id, orders, product_id, reorder_rate, reorders'),
    ('user_stats', (SELECT count(*) FROM user_stats),
     'all_products, average_basket, average_days_between_orders, nb_orders, '
     || 'total_distinct_items, total_items, user_id'),
    ('user_product_stats', (SELECT count(*) FROM user_product_stats),
     'last_order_id, nb_orders, product_id, sum_pos_in_cart, user_id'),
    ('enriched_prior_lines', (SELECT count(*) FROM enriched_prior_lines),
     'add_to_cart_order, days_since_prior_order, eval_set, order_dow, order_hour_of_day, '
     || 'order_id, order_number, product_id, reordered, user_id')
) t(table_name, row_count, column_names)
