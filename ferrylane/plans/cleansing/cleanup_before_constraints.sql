WITH checked AS (
    SELECT o.order_id, o.quantity::BIGINT AS old_quantity, o.status AS old_status,
        CASE WHEN a.account_id IS NULL THEN 'orphan' WHEN o.quantity = 0 THEN 'zero_quantity' END
            AS reject_reason,
        lower(trim(o.status, ' ')) AS written,
        CASE
            WHEN written IN ('new', 'paid', 'shipped', 'cancelled') THEN written
            WHEN written = 'shiped' THEN 'shipped'
            ELSE 'on_hold'
        END AS new_status,
        coalesce(a.email, 'missing+' || a.account_id || '@invalid.example') AS email
    FROM shop_orders o LEFT JOIN shop_accounts a ON a.account_id = o.account_id
)
SELECT order_id, reject_reason,
    if(reject_reason IS NULL, abs(old_quantity), old_quantity) AS quantity,
    if(reject_reason IS NULL, new_status, old_status) AS status,
    quantity <> old_quantity OR status <> old_status AS repaired, email
FROM checked
