-- The mean F1 per labelled order at each threshold.
-- uses: train_features, highest_scores
SELECT threshold, count(*) AS n_orders, count(*) FILTER (predicted = 0) AS none_predicted,
       count(*) FILTER (predicted + n_true = 0) AS none_correct,
       avg(if(predicted + n_true = 0, 1, 2 * hits / (predicted + n_true))) AS mean_f1
FROM (
    SELECT order_id, threshold, count(label) AS n_true,
           count(*) FILTER (score > threshold) AS predicted,
           count(label) FILTER (score > threshold) AS hits
    FROM (
        SELECT order_id, unnest(range(10, 51)) / 100 AS threshold
        FROM basket_orders WHERE eval_set = 'train'
    ) LEFT JOIN (
        FROM highest_scores
        FULL JOIN (FROM train_features WHERE label = 1) USING (order_id, product_id)
    ) USING (order_id)
    GROUP BY order_id, threshold
)
GROUP BY threshold
