-- The accepted line records.
-- uses: export_records
SELECT file_id, file_kind, cell['order_id']::BIGINT AS order_id,
       cell['product_id']::BIGINT AS product_id,
       cell['add_to_cart_order']::INT AS add_to_cart_order,
       cell['reordered']::INT AS reordered
FROM export_records WHERE file_kind IN ('priors', 'train') AND fits
