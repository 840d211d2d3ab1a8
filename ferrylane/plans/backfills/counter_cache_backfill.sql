SELECT account_id, count(order_id) AS orders_count, max(o.created_at) AS last_order_at
FROM shop_accounts LEFT JOIN shop_orders o USING (account_id)
GROUP BY account_id
