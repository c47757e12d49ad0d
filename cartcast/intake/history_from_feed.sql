-- Every order and product of the purchase log, with the columns that the model's inputs have.
WITH usable AS (
    SELECT DISTINCT event_id, order_id, user_id, product_id, add_to_cart_order,
           make_timestamp(epoch_us(placed_at)) AS placed
    FROM line_feed
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND placed_at IS NOT NULL
), checkouts AS (
    SELECT order_id, user_id, placed FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY placed, event_id) = 1
), sequenced AS (
    SELECT *, row_number() OVER in_time AS number, count(*) OVER (PARTITION BY user_id) AS orders,
           placed::DATE - lag(placed::DATE) OVER in_time AS gap
    FROM checkouts
    WINDOW in_time AS (PARTITION BY user_id ORDER BY placed, order_id)
), bought AS (
    SELECT order_id, product_id, min(add_to_cart_order) AS added FROM usable GROUP BY ALL
)
SELECT order_id, product_id, user_id,
       if(number = orders AND orders > 1, 'train', 'prior') AS eval_set,
       number::INT AS order_number, dayofweek(placed)::INT AS order_dow,
       hour(placed)::INT AS order_hour_of_day,
       if(gap > 30, 30, gap)::DOUBLE AS days_since_prior_order,
       row_number() OVER (PARTITION BY order_id ORDER BY added, product_id)::INT
           AS add_to_cart_order,
       (number > min(number) OVER (PARTITION BY user_id, product_id))::INT AS reordered
FROM bought JOIN sequenced USING (order_id)
