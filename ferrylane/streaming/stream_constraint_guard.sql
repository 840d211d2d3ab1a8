WITH states AS (
    SELECT order_id, account_id, status, quantity, price, NULL::BIGINT AS event_id, false AS deleted
    FROM shop_orders
    UNION ALL SELECT DISTINCT order_id, account_id, order_row.status, order_row.quantity,
        order_row.price, event_id, kind = 'order_delete'
    FROM shop_events
    WHERE kind IN ('order_insert', 'order_update', 'order_delete') AND order_id IS NOT NULL
), judged AS (
    SELECT *,
        [name FOR name IN [
            if(has_account, NULL, 'order_account_fk'),
            if(quantity > 0, NULL, 'quantity_positive'),
            if(price > 0, NULL, 'price_positive'),
            if(status IN ('new', 'paid', 'shipped', 'cancelled', 'on_hold'), NULL, 'status_valid')
        ] IF name IS NOT NULL AND NOT deleted] AS broke
    FROM states
        LEFT JOIN (SELECT account_id, true AS has_account FROM shop_accounts) USING (account_id)
), deciding AS (
    FROM judged
    WHERE event_id IS NULL OR len(broke) = 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC NULLS LAST) = 1
), refused AS (
    SELECT order_id, count(*) AS events,
        array_to_string(list_sort(list_distinct(flatten(list(broke)))), ',') AS refused_for
    FROM judged WHERE event_id IS NOT NULL AND len(broke) > 0 GROUP BY order_id
)
SELECT order_id, broke IS NOT NULL AS stored, account_id, status, quantity, price,
    len(broke) = 0 AS valid, coalesce(events, 0) AS refused_events, refused_for
FROM (FROM deciding WHERE NOT deleted) FULL JOIN refused USING (order_id)
