-- The customers, addresses, categories, products and order headers that one run loads.
WITH records AS (
    SELECT 'customer' AS kind, legacy_cust_no::VARCHAR AS record_key, * FROM {{stage_customers}}
    UNION ALL BY NAME
    SELECT 'address' AS kind, legacy_cust_no::VARCHAR AS record_key, * FROM {{stage_addresses}}
    UNION ALL BY NAME
    SELECT 'category' AS kind, category_key AS record_key, name FROM {{named_categories}}
    UNION ALL BY NAME
    SELECT 'product' AS kind, sku AS record_key, * FROM {{stage_products}}
    UNION ALL BY NAME
    SELECT DISTINCT 'orders' AS kind, order_no AS record_key, order_no, legacy_cust_no,
        order_date, status
    FROM {{accepted_lines}}
)
FROM records WHERE (SELECT bool_and(ok) FROM {{validate_gate}})
