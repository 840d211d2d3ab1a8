SELECT page_no, min(order_id) AS first_id, max(order_id) AS last_id, count(*) AS order_count
FROM (
    SELECT order_id, (row_number() OVER (ORDER BY order_id) + 4999) // 5000 AS page_no
    FROM shop_orders
)
GROUP BY page_no
