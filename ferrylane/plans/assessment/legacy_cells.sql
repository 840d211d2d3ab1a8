-- Every value of the old shop as text, with its row's key. Each column also gets one row that is
-- not present, so that it appears even when its table is empty.
WITH customers AS (
    SELECT true AS present, cust_no::VARCHAR AS source_key, 0 AS line, COLUMNS(*)::VARCHAR
    FROM legacy_customers
    UNION ALL BY NAME SELECT NULL AS present
), products AS (
    SELECT true AS present, sku AS source_key, 0 AS line, COLUMNS(*)::VARCHAR FROM legacy_products
    UNION ALL BY NAME SELECT NULL AS present
), order_lines AS (
    SELECT true AS present, order_no AS source_key, line_no AS line, COLUMNS(*)::VARCHAR
    FROM legacy_order_lines
    UNION ALL BY NAME SELECT NULL AS present
)
SELECT 'customers' AS table_name, * FROM customers UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present, source_key, line))))
UNION ALL SELECT 'products', * FROM products UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present, source_key, line))))
UNION ALL SELECT 'order_lines', * FROM order_lines UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present, source_key, line))))
