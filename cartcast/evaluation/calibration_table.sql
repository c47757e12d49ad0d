-- Purchase rates in ten equal score groups.
-- uses: labelled_scores
SELECT *, positive_rate / nullif(sum(positives) OVER () / sum(n_pairs) OVER (), 0) AS lift,
       sum(positives) OVER (ORDER BY decile) / nullif(sum(positives) OVER (), 0) AS cumulative_gain
FROM (
    SELECT (1 + 10 * i // n)::INT AS decile, count(*) AS n_pairs,
           count(*) FILTER (bought) AS positives, avg(score) AS mean_score,
           positives / n_pairs AS positive_rate
    FROM (
        SELECT *, row_number() OVER (ORDER BY score DESC, order_id, product_id) - 1 AS i,
               count(*) OVER () AS n
        FROM labelled_scores
    )
    GROUP BY decile
)
