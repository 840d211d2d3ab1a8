-- Each record of any entity, and whether it is rejected.
SELECT 'customer' AS entity, cust_no::VARCHAR AS source_key, rejected FROM {{validated_customers}}
UNION ALL SELECT 'product', sku, rejected FROM {{validated_products}}
UNION ALL SELECT DISTINCT 'order', order_no, rejected FROM {{validated_lines}}
