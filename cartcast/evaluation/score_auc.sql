-- The AUC over all pairs, by rank sums, and within orders, by comparing every two products.
-- uses: labelled_scores
FROM (
    SELECT count(*) FILTER (bought) AS positives, count(*) FILTER (NOT bought) AS negatives,
           (sum(mid_rank) FILTER (bought) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT bought, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM labelled_scores WINDOW w AS (ORDER BY score)
    )
) POSITIONAL JOIN (
    SELECT count(*) AS rated_orders, avg(auc) AS mean_order_auc
    FROM (
        SELECT avg((p.score > n.score)::INT + (p.score = n.score)::INT / 2) AS auc
        FROM labelled_scores p JOIN labelled_scores n USING (order_id)
        WHERE p.bought AND NOT n.bought GROUP BY order_id
    )
)
