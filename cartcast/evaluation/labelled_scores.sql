-- The scores of the 'train' orders, with whether the product was bought.
-- uses: highest_scores
SELECT s.*, EXISTS (
    FROM train_lines t WHERE t.order_id = s.order_id AND t.product_id = s.product_id
) AS bought
FROM highest_scores s JOIN basket_orders USING (order_id) WHERE eval_set = 'train'
