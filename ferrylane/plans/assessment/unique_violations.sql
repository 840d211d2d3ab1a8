SELECT constraint_name, key_value, count(*) AS account_count,
    min(account_id) AS first_id, max(account_id) AS last_id
FROM (
    SELECT 'open_email' AS constraint_name, email AS key_value, account_id
    FROM shop_accounts WHERE deleted_at IS NULL
    UNION ALL SELECT 'email_any_case', lower(email), account_id FROM shop_accounts
    UNION ALL SELECT 'tax_number', tax_number, account_id FROM shop_accounts
    UNION ALL SELECT 'public_id', lower(public_id), account_id FROM shop_accounts
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING account_count > 1
