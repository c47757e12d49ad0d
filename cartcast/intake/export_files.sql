-- Every export's non-empty lines as lists of unquoted fields, and the columns that it needs.
SELECT *, file_lines[1] AS header, CASE file_kind
        WHEN 'orders' THEN ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow',
                            'order_hour_of_day', 'days_since_prior_order']
        WHEN 'products' THEN ['product_id', 'product_name', 'aisle_id', 'department_id']
        ELSE ['order_id', 'product_id', 'add_to_cart_order', 'reordered']
    END AS needed
FROM (
    SELECT file_id, file_kind, received_at, [
        [if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''
    ] AS file_lines
    FROM csv_drops WHERE file_kind IN ('orders', 'products', 'priors', 'train')
)
