-- The side of every labelled candidate.
-- uses: train_features
SELECT order_id, product_id, label,
       CASE WHEN ('0x' || md5('42:' || order_id || ':' || product_id)[:8])::BIGINT < 0.95 * 2 ** 32
            THEN 'train' ELSE 'validation' END AS side
FROM train_features
