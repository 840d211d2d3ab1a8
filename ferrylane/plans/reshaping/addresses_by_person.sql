-- The one-to-many addresses, apart from their new ids.
SELECT account_id AS source_account_id, owner_id, street, city,
    row_number() OVER (PARTITION BY owner_id ORDER BY created_at, account_id) = 1 AS is_primary
FROM {{accounts_by_person}}
WHERE street IS NOT NULL AND city IS NOT NULL
