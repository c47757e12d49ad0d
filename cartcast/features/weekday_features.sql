-- The two optional features.
-- uses: candidate_features
SELECT order_id, product_id, eval_set, dow, UP_same_dow_as_last_order FROM candidate_features
