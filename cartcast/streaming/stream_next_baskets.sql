-- The habitual products of every user in the feed.
-- uses: stream_user_product_upsert
WITH counted AS (FROM line_feed WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, o.nb_orders, coalesce(
    string_agg(product_id, ' ' ORDER BY product_id) FILTER (4 * p.nb_orders > o.nb_orders), 'None'
) AS products
FROM (
    SELECT user_id, count(*) AS nb_orders
    FROM (SELECT user_id, order_id FROM basket_orders UNION SELECT user_id, order_id FROM counted)
    WHERE user_id IN (SELECT user_id FROM counted) GROUP BY user_id
) o JOIN stream_user_product_upsert p USING (user_id)
GROUP BY user_id, o.nb_orders
