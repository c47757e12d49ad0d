-- The Kolmogorov-Smirnov distance between each feature's 'train' and 'test' values.
-- uses: numeric_feature_values
SELECT feature, count(a) AS n_train, count(b) AS n_test, avg(a) AS mean_train, avg(b) AS mean_test,
       max(abs(share_a - share_b)) AS ks_distance
FROM (
    SELECT *, count(a) OVER upto / nullif(count(a) OVER whole, 0) AS share_a,
           count(b) OVER upto / nullif(count(b) OVER whole, 0) AS share_b
    FROM (
        SELECT feature, x, if(eval_set = 'train', x, NULL) AS a, if(eval_set = 'test', x, NULL) AS b
        FROM numeric_feature_values
    )
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
)
GROUP BY feature
