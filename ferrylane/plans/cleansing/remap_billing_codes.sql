SELECT order_id, billing_code AS old_code,
    CASE billing_code
        WHEN 'N' THEN 'new'
        WHEN 'PEND' THEN 'new'
        WHEN 'P' THEN 'paid'
        WHEN 'S' THEN 'shipped'
        WHEN 'X' THEN if(refunded_at IS NULL, 'cancelled', 'refunded')
        ELSE billing_code
    END AS new_code,
    billing_code IN ('N', 'PEND', 'P', 'S', 'X') AS mapped
FROM shop_orders
