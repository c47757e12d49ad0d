-- On-time and late lines per UTC hour and department.
SELECT to_timestamp(floor(epoch(placed_at) / 3600) * 3600) AS hour_start, department_id,
       count(*) FILTER (NOT late) AS n_lines,
       coalesce(sum(reordered) FILTER (NOT late), 0)::BIGINT AS reorders,
       count(*) FILTER (late) AS late_lines
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(placed_at) > 7200e6 AS late FROM line_feed
)
JOIN products USING (product_id)
WHERE placed_at IS NOT NULL GROUP BY ALL
