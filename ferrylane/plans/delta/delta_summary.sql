WITH marks(table_name, old_mark, later_mark) AS (
    SELECT 'customers', (SELECT max(updated_at) FROM legacy_customers), max(updated_at)
    FROM later_customers
    UNION ALL SELECT 'products', NULL, NULL
    UNION ALL
    SELECT 'order_lines', (SELECT max(updated_at) FROM legacy_order_lines), max(updated_at)
    FROM later_order_lines
)
SELECT table_name,
    count(*) FILTER (change_kind = 'changed') AS changed_rows,
    count(*) FILTER (change_kind = 'deleted') AS deleted_rows,
    old_mark AS old_watermark, greatest(old_mark, later_mark) AS new_watermark,
    0::BIGINT AS second_pass_rows
FROM marks LEFT JOIN {{delta_extract}} USING (table_name)
GROUP BY table_name, old_mark, later_mark
