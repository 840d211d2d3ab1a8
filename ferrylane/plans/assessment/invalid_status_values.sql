SELECT status, count(*) AS order_count
FROM shop_orders
WHERE status NOT IN ('new', 'paid', 'shipped', 'cancelled')
GROUP BY status
