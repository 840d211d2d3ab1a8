SELECT account_id, street, city, zip
FROM shop_accounts
WHERE coalesce(street, city, zip) IS NOT NULL
