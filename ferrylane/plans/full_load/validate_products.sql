SELECT sku, if(price_cents IS NULL, 'amount_format', 'price_not_positive') AS rule,
    price AS raw_value
FROM {{validated_products}}
WHERE rejected
