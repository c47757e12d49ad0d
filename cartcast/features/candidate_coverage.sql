-- How much of each labelled basket its user had bought before.
-- uses: train_features
SELECT *, bought - covered AS first_time, covered / nullif(bought, 0) AS recall_ceiling
FROM (
    SELECT order_id, user_id,
           (SELECT count(*) FROM train_features f WHERE f.order_id = o.order_id) AS candidates,
           (SELECT count(DISTINCT product_id) FROM train_lines t
            WHERE t.order_id = o.order_id) AS bought,
           (SELECT count(*) FROM train_features f
            WHERE f.order_id = o.order_id AND label = 1) AS covered
    FROM basket_orders o WHERE eval_set = 'train'
)
