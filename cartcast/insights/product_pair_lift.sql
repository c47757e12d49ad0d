-- Pairs of products that share at least five baskets.
-- uses: basket_contents
SELECT *, together / baskets_a AS confidence_a_to_b, together / baskets_b AS confidence_b_to_a,
       together * (SELECT count(DISTINCT order_id) FROM prior_lines)
           / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM basket_contents a JOIN basket_contents b USING (order_id)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING together >= 5
)
