-- The rows that break each integrity rule.
-- uses: orders_with_null_gaps
WITH order_flags AS (
    SELECT 'basket_orders' AS table_name,
           coalesce(eval_set NOT IN ('prior', 'train', 'test'), true) AS bad_eval_set,
           order_dow < 0 OR order_dow > 6 AS bad_dow,
           order_hour_of_day < 0 OR order_hour_of_day > 23 AS bad_hour,
           CASE WHEN gap IS NULL THEN order_number > 1 ELSE gap < 0 END AS bad_gap,
           count(*) OVER (PARTITION BY user_id, order_number) > 1 AS shared_order_number
    FROM orders_with_null_gaps
), line_flags AS (
    SELECT kind || '_lines' AS table_name,
           o.order_id IS NULL AS unknown_order,
           product_id NOT IN (SELECT product_id FROM products) AS unknown_product,
           o.order_id IS NOT NULL AND eval_set IS DISTINCT FROM kind AS wrong_eval_set,
           count(*) OVER (PARTITION BY kind, l.order_id, product_id) > 1 AS repeated_pair,
           reordered NOT IN (0, 1) AS bad_flag,
           add_to_cart_order < 1 AS bad_position
    FROM (SELECT 'prior' AS kind, * FROM prior_lines UNION ALL SELECT 'train', * FROM train_lines) l
    LEFT JOIN basket_orders o ON o.order_id = l.order_id
)
SELECT table_name, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS bad_rows
FROM (
    FROM order_flags UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL
    FROM line_flags UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE table_name)))
)
GROUP BY table_name, rule_name
