SELECT code, label, sort_order, count(order_id) AS order_count,
    count(*) FILTER (status = 'on_hold') AS moved_in
FROM (VALUES ('new', 'New', 10), ('paid', 'Paid', 20), ('shipped', 'Shipped', 30),
    ('cancelled', 'Cancelled', 50)) lookup(code, label, sort_order)
LEFT JOIN shop_orders ON code = if(status = 'on_hold', 'new', status)
GROUP BY ALL
ORDER BY sort_order
