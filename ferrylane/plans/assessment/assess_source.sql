WITH shared_emails AS (
    SELECT count(*) AS holders FROM legacy_customers
    WHERE email IS NOT NULL GROUP BY lower(trim(email, ' ')) HAVING holders > 1
), no_customer AS (
    FROM legacy_order_lines ANTI JOIN legacy_customers USING (cust_no)
), no_product AS (
    FROM legacy_order_lines ANTI JOIN legacy_products USING (sku)
)
SELECT 'customers' AS metric, count(*) AS amount FROM legacy_customers
UNION ALL SELECT 'products', count(*) FROM legacy_products
UNION ALL SELECT 'lines', count(*) FROM legacy_order_lines
UNION ALL SELECT 'orders', count(DISTINCT order_no) FROM legacy_order_lines
UNION ALL SELECT 'email_invalid', count(*) FROM legacy_customers
WHERE NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')
UNION ALL SELECT 'email_upper', count(*) FROM legacy_customers WHERE email <> lower(email)
UNION ALL SELECT 'email_padded', count(*) FROM legacy_customers WHERE email <> trim(email, ' ')
UNION ALL SELECT 'duplicate_groups', count(*) FROM shared_emails
UNION ALL SELECT 'duplicate_extra', coalesce(sum(holders - 1), 0)::BIGINT FROM shared_emails
UNION ALL SELECT 'address_unparseable', count(*) FROM {{validated_customers}} WHERE NOT address_ok
UNION ALL SELECT 'unknown_customer_lines', count(*) FROM no_customer
UNION ALL SELECT 'unknown_customer_orders', count(DISTINCT order_no) FROM no_customer
UNION ALL SELECT 'unknown_product_lines', count(*) FROM no_product
UNION ALL SELECT 'unknown_product_orders', count(DISTINCT order_no) FROM no_product
UNION ALL
SELECT 'name_words_' || (len(regexp_extract_all(trim(full_name, ' '), '[\s\v]+')) + 1), count(*)
FROM legacy_customers WHERE full_name IS NOT NULL GROUP BY ALL
