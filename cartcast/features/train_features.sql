-- The labelled feature matrix.
-- uses: candidate_features
SELECT * EXCLUDE (eval_set, dow, UP_same_dow_as_last_order)
FROM candidate_features WHERE eval_set = 'train'
