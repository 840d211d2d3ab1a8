-- The old keys of the id map, each with the old key of the row that it must point to.
SELECT 'customer' AS entity, cust_no::VARCHAR AS legacy_key, survivor_cust_no::VARCHAR AS owner_key
FROM {{stage_customer_aliases}}
UNION ALL SELECT 'category', name, name FROM {{named_categories}}
UNION ALL SELECT 'product', sku, sku FROM {{stage_products}}
UNION ALL SELECT 'order', order_no, order_no FROM {{stage_orders}}
