-- The ten most reordered products of each aisle.
-- uses: product_stats
SELECT s.aisle_id, (rank() OVER (aisle ORDER BY reorders DESC, s.orders DESC, product_id))::INT
           AS aisle_rank,
       product_id, product_name, s.orders, reorders,
       reorders / nullif(sum(reorders) OVER aisle, 0) AS aisle_share
FROM product_stats s JOIN products USING (product_id) WHERE s.orders IS NOT NULL
WINDOW aisle AS (PARTITION BY s.aisle_id) QUALIFY aisle_rank <= 10
