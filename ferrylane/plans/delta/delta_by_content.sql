FROM {{delta_extract}} WHERE change_kind = 'deleted' OR table_name = 'products'
UNION ALL SELECT 'customers', cust_no::VARCHAR, 0, 'changed'
FROM (FROM later_customers EXCEPT FROM legacy_customers)
UNION ALL SELECT 'order_lines', order_no, line_no, 'changed'
FROM (FROM later_order_lines EXCEPT FROM legacy_order_lines)
