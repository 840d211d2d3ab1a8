SELECT order_id, timezone('Europe/Belgrade', created_at) AS created_instant,
    CASE
        WHEN timezone('Europe/Belgrade', created_instant) <> created_at THEN 'skipped'
        WHEN timezone('Europe/Belgrade', created_instant - INTERVAL 1 HOUR) = created_at
            THEN 'ambiguous'
        ELSE 'normal'
    END AS time_kind,
    ((epoch_us(created_at) - epoch_us(created_instant)) // 60000000)::INTEGER AS offset_minutes
FROM shop_orders
