WITH deciding AS (
    FROM shop_events
    WHERE kind IN ('order_insert', 'order_update', 'order_delete') AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
)
SELECT order_id, account_id, created_at, status, quantity, price, NULL::BIGINT AS last_event_id
FROM shop_orders ANTI JOIN deciding USING (order_id)
UNION ALL SELECT order_id, account_id, order_row.*, event_id
FROM deciding WHERE kind <> 'order_delete'
