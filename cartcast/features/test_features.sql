-- The unlabelled feature matrix.
-- uses: candidate_features
SELECT * EXCLUDE (label, eval_set, dow, UP_same_dow_as_last_order)
FROM candidate_features WHERE eval_set = 'test'
