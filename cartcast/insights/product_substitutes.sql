-- The products most often added in the aisle of a dropped one.
-- uses: basket_sequence
WITH held AS (
    SELECT DISTINCT user_id, basket_no, baskets, product_id, aisle_id
    FROM basket_sequence JOIN prior_lines USING (order_id) JOIN products USING (product_id)
), dropped AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS drops
    FROM (
        SELECT user_id, basket_no, aisle_id, product_id FROM held WHERE basket_no < baskets
        EXCEPT SELECT user_id, basket_no - 1, aisle_id, product_id FROM held
    )
), added AS (
    SELECT user_id, basket_no - 1 AS basket_no, aisle_id, product_id AS substitute_id FROM held
    EXCEPT SELECT user_id, basket_no, aisle_id, product_id FROM held
)
SELECT product_id,
       (rank() OVER (PARTITION BY product_id ORDER BY count(*) DESC, substitute_id))::INT
           AS substitute_rank,
       substitute_id, count(*) AS swaps, drops, swaps / drops AS swap_rate
FROM dropped JOIN added USING (user_id, basket_no, aisle_id)
GROUP BY product_id, substitute_id, drops QUALIFY substitute_rank <= 3
