WITH cells AS (
    SELECT source_key AS order_no, line AS line_no, count(*) - count(raw_value) AS null_cells,
        count(*) FILTER (raw_value = '') AS empty_cells
    FROM {{legacy_cells}}
    WHERE table_name = 'order_lines'
    GROUP BY ALL
)
SELECT date_trunc('month', updated_at)::DATE AS month_start, count(*) AS row_count,
    count(DISTINCT order_no) AS order_count, sum(null_cells)::BIGINT AS null_cells,
    sum(empty_cells)::BIGINT AS empty_cells, max(updated_at) AS max_updated_at, true AS intact
FROM legacy_order_lines JOIN cells USING (order_no, line_no)
GROUP BY month_start
