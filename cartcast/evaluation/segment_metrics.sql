-- Precision, recall and F1 by department, hour and length of history.
-- uses: labelled_scores
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM (
    SELECT dimension, segment, count(*) AS n_pairs, count(*) FILTER (picked AND bought) AS tp,
           count(*) FILTER (picked AND NOT bought) AS fp,
           count(*) FILTER (bought AND NOT picked) AS fn
    FROM (
        SELECT score > 0.22e0 AS picked, bought, department_id, order_hour_of_day, user_total_orders
        FROM labelled_scores
        JOIN (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS user_total_orders FROM basket_orders
        ) USING (order_id)
        LEFT JOIN products USING (product_id)
    ) UNPIVOT (segment FOR dimension IN (department_id, order_hour_of_day, user_total_orders))
    GROUP BY dimension, segment
)
