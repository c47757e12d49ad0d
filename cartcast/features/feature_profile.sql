-- Summary statistics of each numeric training feature.
-- uses: numeric_feature_values
SELECT feature, count(x) AS n_present, count(*) - count(x) AS n_missing, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       nullif(corr(x, label), 'NaN') AS label_corr
FROM numeric_feature_values WHERE eval_set = 'train' GROUP BY feature
