-- Every old product with its price in cents, its category name, and whether it is rejected.
SELECT p.*,
    c.name AS category_name,
    if(regexp_full_match(price, ' *\d{1,9}([.,]\d\d?)? *'),
        (replace(price, ',', '.')::DECIMAL(14, 2) * 100)::BIGINT, NULL) AS price_cents,
    coalesce(price_cents, 0) = 0 AS rejected
FROM legacy_products p
LEFT JOIN {{named_categories}} c ON c.category_key = lower(trim(p.category, ' '))
