-- Every record's needed fields by name, and whether they all fit.
-- uses: export_files
SELECT file_id, file_kind, received_at, line_no, cell, len(cells) = len(header) AND list_bool_and([
    CASE WHEN cell[c] IS NULL THEN false
         WHEN c IN ('eval_set', 'product_name') THEN true
         WHEN c = 'days_since_prior_order'
             THEN regexp_full_match(cell[c], '|NaN| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND NOT coalesce(isinf(try_cast(cell[c] AS DOUBLE)), cell[c] != '')
         WHEN NOT regexp_full_match(cell[c], ' *[+-]?\d+ *') THEN false
         WHEN c IN ('order_id', 'user_id', 'product_id')
             THEN try_cast(cell[c] AS BIGINT) IS NOT NULL
         ELSE try_cast(cell[c] AS INT) IS NOT NULL
    END FOR c IN needed
]) AS fits
FROM (
    SELECT *, map(needed, [cells[list_position(header, c)] FOR c IN needed]) AS cell
    FROM (
        SELECT * EXCLUDE file_lines, unnest(file_lines) AS cells,
               generate_subscripts(file_lines, 1) AS line_no
        FROM export_files
    )
    WHERE line_no > 1
)
