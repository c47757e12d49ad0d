-- All frequent sets of products, grown one product at a time.
-- uses: basket_contents
WITH RECURSIVE common AS (
    SELECT *, greatest(20, (SELECT count(DISTINCT order_id) FROM prior_lines) / 1000) AS needed
    FROM basket_contents
), held AS (
    SELECT order_id, [product_id] AS items FROM common WHERE baskets >= needed
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM held JOIN common USING (order_id) WHERE product_id > items[-1] AND baskets >= needed
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= needed
)
SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS n_items, n_baskets,
       n_baskets / (SELECT count(DISTINCT order_id) FROM prior_lines) AS support
FROM (SELECT items, count(*) AS n_baskets FROM held GROUP BY items)
