SELECT owner_id AS account_id, sku, count(DISTINCT holder) AS holders,
    NOT bool_or(holder = owner_id) AS inherited
FROM (SELECT owner_id, account_id AS holder, unnest(wishlist) AS sku FROM {{accounts_by_person}})
WHERE sku IS NOT NULL
GROUP BY owner_id, sku
