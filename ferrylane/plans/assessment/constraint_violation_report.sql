WITH tests AS (
    SELECT 'order_account_fk' AS constraint_name, order_id AS id,
        account_id NOT IN (SELECT account_id FROM shop_accounts) AS broken
    FROM shop_orders
    UNION ALL SELECT 'quantity_positive', order_id, quantity <= 0 FROM shop_orders
    UNION ALL SELECT 'price_positive', order_id, price <= 0 FROM shop_orders
    UNION ALL SELECT 'status_valid', order_id, status NOT IN ('new', 'paid', 'shipped', 'cancelled')
    FROM shop_orders
    UNION ALL SELECT 'email_not_null', account_id, email IS NULL FROM shop_accounts
    UNION ALL SELECT 'country_not_null', account_id, country_code IS NULL FROM shop_accounts
    UNION ALL SELECT 'payment_order_fk', payment_id,
        order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
    FROM legacy_payments
)
SELECT constraint_name, count(id) AS checked, count(*) FILTER (broken) AS violations,
    min(id) FILTER (broken) AS first_id, violations = 0 AS ok
FROM (VALUES ('order_account_fk'), ('quantity_positive'), ('price_positive'), ('status_valid'),
    ('email_not_null'), ('country_not_null'), ('payment_order_fk')) names(constraint_name)
LEFT JOIN tests USING (constraint_name)
GROUP BY constraint_name
