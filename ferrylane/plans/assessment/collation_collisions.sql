SELECT equality, min(account_id) AS first_id, count(*) AS account_count,
    count(DISTINCT email) AS spellings
FROM (
    SELECT 'case' AS equality, lower(email) AS compared, * FROM shop_accounts
    UNION ALL SELECT 'case_accent', strip_accents(lower(email)), * FROM shop_accounts
    UNION ALL SELECT 'case_padding', rtrim(lower(email), ' '), * FROM shop_accounts
)
WHERE email IS NOT NULL
GROUP BY equality, compared
HAVING account_count > 1
