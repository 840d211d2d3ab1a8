-- Every account with the oldest account of its person.
SELECT *,
    first_value(account_id) OVER (
        PARTITION BY lower(trim(email, ' ')), if(email IS NULL, account_id, NULL)
        ORDER BY created_at, account_id
    ) AS owner_id
FROM shop_accounts
