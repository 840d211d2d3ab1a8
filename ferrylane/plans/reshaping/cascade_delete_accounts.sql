WITH below AS (
    SELECT account_id,
        (SELECT count(*) FROM shop_orders o WHERE o.account_id = a.account_id) AS orders,
        (SELECT count(*) FROM shop_orders o JOIN shop_events USING (order_id)
            WHERE o.account_id = a.account_id) AS events,
        (SELECT count(*) FROM shop_orders o JOIN legacy_payments USING (order_id)
            WHERE o.account_id = a.account_id) AS payments
    FROM shop_accounts a
    WHERE deleted_at IS NOT NULL
)
SELECT account_id, if(payments > 0, 'blocked', 'deleted') AS outcome, payments AS blocking_payments,
    if(payments > 0, 0, orders) AS orders_removed, if(payments > 0, 0, events) AS events_removed
FROM below
