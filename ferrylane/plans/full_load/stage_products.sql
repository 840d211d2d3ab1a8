SELECT sku, trim(title, ' ') AS title, category_name, price_cents
FROM {{validated_products}}
WHERE NOT rejected
