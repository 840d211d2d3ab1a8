WITH customers AS {{validated_customers}}, lines AS {{parsed_lines}}
SELECT 'customers' AS table_name, 'email' AS column_name, count(email) AS filled_count,
    count(*) FILTER (email_ok) AS readable_count
FROM customers
UNION ALL SELECT 'customers', 'phone', count(phone), count(clean_phone) FROM customers
UNION ALL SELECT 'customers', 'address', count(address), count(*) FILTER (address_ok) FROM customers
UNION ALL SELECT 'customers', 'created', count(created), count(created_on) FROM customers
UNION ALL SELECT 'products', 'price', count(price), count(price_cents) FROM {{validated_products}}
UNION ALL SELECT 'order_lines', 'order_date', count(order_date), count(ordered_on) FROM lines
UNION ALL SELECT 'order_lines', 'qty', count(qty), count(quantity) FROM lines
UNION ALL SELECT 'order_lines', 'unit_price', count(unit_price), count(unit_price_cents) FROM lines
