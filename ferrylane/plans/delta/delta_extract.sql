SELECT 'customers' AS table_name, cust_no::VARCHAR AS source_key, 0::BIGINT AS line_no,
    'changed' AS change_kind
FROM {{changed_customers}}
UNION ALL SELECT 'customers', cust_no::VARCHAR, 0, 'deleted'
FROM legacy_customers ANTI JOIN later_customers USING (cust_no)
UNION ALL SELECT 'products', sku, 0, 'changed'
FROM (FROM later_products EXCEPT FROM legacy_products)
UNION ALL SELECT 'products', sku, 0, 'deleted'
FROM legacy_products ANTI JOIN later_products USING (sku)
UNION ALL SELECT 'order_lines', order_no, line_no, 'changed' FROM {{changed_lines}}
UNION ALL SELECT 'order_lines', order_no, line_no, 'deleted'
FROM legacy_order_lines ANTI JOIN later_order_lines USING (order_no, line_no)
