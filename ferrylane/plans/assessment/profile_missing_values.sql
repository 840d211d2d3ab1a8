SELECT table_name, column_name, count(present) AS row_count,
    count(present) - count(raw_value) AS null_count,
    count(present) - count(nullif(trim(raw_value, ' '), '')) AS missing_count
FROM {{legacy_cells}}
WHERE column_name NOT IN ('cust_no', 'order_no', 'line_no', 'active', 'updated_at')
    AND (table_name, column_name) <> ('products', 'sku')
GROUP BY ALL
