-- The accepted order records.
-- uses: export_records
SELECT file_id, cell['order_id']::BIGINT AS order_id, cell['user_id']::BIGINT AS user_id,
       nullif(cell['eval_set'], '') AS eval_set, cell['order_number']::INT AS order_number,
       cell['order_dow']::INT AS order_dow, cell['order_hour_of_day']::INT AS order_hour_of_day,
       nullif(nullif(cell['days_since_prior_order'], ''), 'NaN')::DOUBLE AS days_since_prior_order
FROM export_records WHERE file_kind = 'orders' AND fits
