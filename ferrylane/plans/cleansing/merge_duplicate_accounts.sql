SELECT owner_id AS account_id, any_value(lower(trim(email, ' '))) AS email,
    first(phone ORDER BY a.account_id = owner_id DESC, created_at DESC, a.account_id DESC)
        FILTER (phone IS NOT NULL) AS phone,
    count(*) - 1 AS merged_accounts, coalesce(sum(o.orders), 0)::BIGINT AS order_count
FROM {{accounts_by_person}} a
LEFT JOIN (SELECT account_id, count(*) AS orders FROM shop_orders GROUP BY ALL) o
    ON o.account_id = a.account_id
GROUP BY owner_id
