WITH history AS (
    SELECT *, 1::BIGINT AS batch_id, false AS is_deleted FROM legacy_order_lines
    UNION ALL SELECT *, 2, false FROM {{changed_lines}}
    UNION ALL SELECT *, 2, true
    FROM legacy_order_lines ANTI JOIN later_order_lines USING (order_no, line_no)
)
SELECT order_no, line_no, status_code, sku, qty, unit_price, batch_id, is_deleted,
    count(*) OVER line AS versions
FROM history
WINDOW line AS (PARTITION BY order_no, line_no)
QUALIFY batch_id = max(batch_id) OVER line
