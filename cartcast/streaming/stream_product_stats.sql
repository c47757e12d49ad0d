-- Product statistics over past lines and the whole feed.
SELECT product_id, count(event_id) AS feed_lines, nullif(count(flag), 0) AS orders,
       sum(flag)::BIGINT AS reorders, sum(flag) / count(flag) AS reorder_rate
FROM products LEFT JOIN (
    SELECT DISTINCT event_id, product_id, coalesce(reordered, 0) AS flag FROM line_feed
    UNION ALL SELECT NULL, product_id, reordered FROM prior_lines
) USING (product_id)
GROUP BY product_id
