-- Every staged row as text, under the name of the check that looks for it in the target.
WITH lines AS {{accepted_lines}}
SELECT 'customers' AS check_name, to_json(t)::VARCHAR AS content FROM {{stage_customers}} t
UNION ALL SELECT 'addresses', to_json(t)::VARCHAR FROM {{stage_addresses}} t
UNION ALL SELECT 'products', to_json(t)::VARCHAR FROM {{stage_products}} t
UNION ALL SELECT DISTINCT 'orders', concat_ws('|', legacy_cust_no, order_date, status, order_no)
FROM lines
UNION ALL SELECT 'order_lines', json_array(order_no, line_no, sku, qty, unit_price_cents)::VARCHAR
FROM lines
UNION ALL SELECT 'id_map_complete', cust_no::VARCHAR FROM {{stage_customer_aliases}}
