-- List measures at four lengths.
-- uses: labelled_scores
SELECT k, count(*) AS n_orders,
       avg(hits / k) AS precision_at_k, avg(hits / positives) AS recall_at_k,
       avg((hits > 0)::INT) AS hit_rate, avg(gain / ideal) AS ndcg_at_k
FROM (
    SELECT k, count(*) AS positives, count(*) FILTER (place <= k) AS hits,
           sum(if(place <= k, 1 / log2(place + 1), 0)) AS gain,
           sum(if(ideal_place <= k, 1 / log2(ideal_place + 1), 0)) AS ideal
    FROM (
        SELECT *, unnest([1, 5, 10, 20]) AS k,
               row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS place,
               row_number() OVER (PARTITION BY order_id ORDER BY bought DESC) AS ideal_place
        FROM labelled_scores
    )
    WHERE bought GROUP BY order_id, k
)
GROUP BY k
