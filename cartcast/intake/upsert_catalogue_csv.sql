-- The catalogue after the latest accepted record of each product.
-- uses: export_records
WITH latest AS (
    SELECT cell['product_id']::BIGINT AS product_id,
           nullif(cell['product_name'], '') AS product_name,
           cell['aisle_id']::INT AS aisle_id, cell['department_id']::INT AS department_id
    FROM export_records WHERE file_kind = 'products' AND fits
    QUALIFY rank() OVER (
        PARTITION BY product_id ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT *, if(product_id IN (SELECT product_id FROM products), 'replaced', 'inserted') AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN latest USING (product_id)
