WITH ids AS (
    SELECT 'account_id' AS key_name, account_id AS id FROM shop_accounts
    UNION ALL SELECT 'account_id', account_id FROM shop_orders
    UNION ALL SELECT 'account_id', account_id FROM shop_events
    UNION ALL SELECT 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'order_id', order_id FROM shop_events
    UNION ALL SELECT 'order_id', order_id FROM legacy_payments
    UNION ALL SELECT 'payment_id', payment_id FROM legacy_payments
    UNION ALL SELECT 'event_id', event_id FROM shop_events
)
SELECT key_name, max(id) AS max_id,
    (coalesce(max(id), 0)::HUGEINT + 1)::DECIMAL(20, 0) AS next_id,
    (2147483647 - max(id)::HUGEINT)::DECIMAL(20, 0) AS headroom,
    count(*) FILTER (id NOT BETWEEN -2147483648 AND 2147483647) AS overflow_values
FROM (VALUES ('account_id'), ('order_id'), ('payment_id'), ('event_id')) names(key_name)
LEFT JOIN ids USING (key_name)
GROUP BY key_name
