WITH sizes AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT cust_no) AS records,
        min(updated_at) AS oldest_change, max(updated_at) AS newest_change
    FROM legacy_customers
    UNION ALL SELECT 'products', count(*), count(DISTINCT sku), NULL, NULL FROM legacy_products
    UNION ALL
    SELECT 'order_lines', count(*), count(DISTINCT order_no), min(updated_at), max(updated_at)
    FROM legacy_order_lines
)
SELECT *,
    ((200 * row_count + records) // nullif(2 * records, 0) * 0.01)::DECIMAL(21, 2)
        AS rows_per_record
FROM sizes
