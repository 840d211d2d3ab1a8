SELECT account_id, email AS contact_email, coalesce(country_code, 'US') AS country_code,
    'active' AS status, NULL::VARCHAR AS note
FROM shop_accounts
