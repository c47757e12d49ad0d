-- The connected groups of strongly linked products.
-- uses: product_pair_lift
WITH RECURSIVE linked AS (
    SELECT unnest([product_a, product_b]) AS src, unnest([product_b, product_a]) AS dst
    FROM product_pair_lift WHERE 10 * together >= baskets_a + baskets_b - together
), reachable AS (
    SELECT src, dst FROM linked
    UNION
    SELECT r.src, l.dst FROM reachable r JOIN linked l ON l.src = r.dst
)
SELECT src AS product_id, min(dst) AS family_id, count(*) AS family_size, links
FROM reachable JOIN (SELECT src, count(*) AS links FROM linked GROUP BY src) USING (src)
GROUP BY src, links
