WITH old_codes AS (
    SELECT entity, new_code, upper(first(old_code ORDER BY length(old_code), old_code)) AS old_code
    FROM code_map GROUP BY ALL
), customers AS (
    FROM later_customers ANTI JOIN customer_writes USING (cust_no)
    UNION ALL SELECT cust_no,
        coalesce(first_name || ' ' || last_name, first_name, last_name), email,
        phone, street || ', ' || zip || ' ' || city, coalesce(old_code, country_code),
        created_on::VARCHAR, CASE active WHEN true THEN 'A' WHEN false THEN 'I' END, written_at
    FROM (SELECT DISTINCT ON (cust_no) * FROM customer_writes ORDER BY write_id DESC)
    LEFT JOIN old_codes ON entity = 'country' AND new_code = country_code
    WHERE NOT deleted
), products AS (
    FROM later_products ANTI JOIN product_writes USING (sku)
    UNION ALL SELECT sku, title, (price_cents::DECIMAL(30) * 0.01)::VARCHAR, category_name
    FROM (SELECT DISTINCT ON (sku) * FROM product_writes ORDER BY write_id DESC)
    WHERE NOT deleted
), written_lines AS (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT DISTINCT ON (order_no) * FROM order_writes ORDER BY write_id DESC)
    WHERE NOT deleted
), order_lines AS (
    FROM later_order_lines ANTI JOIN order_writes USING (order_no)
    UNION ALL SELECT order_no, line.line_no, cust_no, order_date::VARCHAR,
        coalesce(old_code, status),
        line.sku, line.qty::VARCHAR,
            (line.unit_price_cents::DECIMAL(30) * 0.01)::VARCHAR, written_at
    FROM written_lines LEFT JOIN old_codes ON entity = 'order_status' AND new_code = status
    WHERE line.line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_no, line.line_no ORDER BY place DESC) = 1
)
SELECT table_name, source_key, coalesce(line_no, 0) AS line_no, cust_no, full_name, email, phone,
    address, country, created, active, sku, title, price, category, order_date, status_code, qty,
    unit_price, updated_at
FROM (
    SELECT 'customers' AS table_name, cust_no::VARCHAR AS source_key, * FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, sku AS source_key, * FROM products
    UNION ALL BY NAME SELECT 'order_lines' AS table_name, order_no AS source_key, * FROM order_lines
)
