-- Every old order line with its date, quantity and price, where they are readable.
SELECT *,
    regexp_replace(trim(order_date, ' '), '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1') AS iso_date,
    if(regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') AND iso_date >= '0001',
        try_cast(iso_date AS DATE), NULL) AS ordered_on,
    if(regexp_full_match(qty, ' *\d{1,9} *'), qty::INTEGER, NULL) AS quantity,
    if(regexp_full_match(unit_price, ' *\d{1,9}([.,]\d\d?)? *'),
        (replace(unit_price, ',', '.')::DECIMAL(14, 2) * 100)::BIGINT, NULL) AS unit_price_cents,
    quantity::HUGEINT * unit_price_cents AS cents
FROM legacy_order_lines
