-- True and predicted products of each labelled order.
-- uses: labelled_scores
SELECT order_id, list_sort(coalesce(COLUMNS(* EXCLUDE order_id), []))
FROM (
    SELECT order_id, list(product_id) FILTER (bought) AS truth,
           list(product_id) FILTER (score > 0.22e0) AS predicted,
           list(product_id) FILTER (score > 0.22e0 AND bought) AS hits,
           list(product_id) FILTER (score > 0.22e0 AND NOT bought) AS false_picks,
           list(product_id) FILTER (score <= 0.22e0 AND bought) AS misses
    FROM labelled_scores GROUP BY order_id
)
