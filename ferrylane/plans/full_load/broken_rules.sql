-- Each record of any entity, once per rule that it breaks.
SELECT 'customer' AS entity, cust_no::VARCHAR AS source_key, rule, severity
FROM {{validate_customers}}
UNION ALL SELECT 'product', sku, rule, 'REJECT' FROM {{validate_products}}
UNION ALL SELECT 'order', order_no, rule, 'REJECT' FROM {{validate_orders}}
