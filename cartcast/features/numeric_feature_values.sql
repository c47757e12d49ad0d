-- The numeric features of all candidates in long form, nulls included.
-- uses: candidate_features
FROM (
    SELECT eval_set, label, COLUMNS(* EXCLUDE (
        order_id, product_id, eval_set, label,
        aisle_id, department_id, dow, UP_same_dow_as_last_order
    ))::DOUBLE
    FROM candidate_features
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (eval_set, label))))
