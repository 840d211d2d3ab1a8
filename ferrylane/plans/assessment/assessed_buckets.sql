-- The rows of every format and code in the old shop.
SELECT table_name || '.' || column_name AS full_name,
    coalesce(if(column_name IN ('country', 'active', 'category', 'status_code'),
        lower(trim(raw_value, ' ')),
        regexp_replace(regexp_replace(raw_value, '[A-Za-z]', 'A', 'g'), '\d', '9', 'g')
    ), '<NULL>') AS bucket,
    count(*) AS row_count
FROM {{legacy_cells}}
WHERE present AND column_name IN (
    'created', 'phone', 'price', 'order_date', 'qty', 'country', 'active', 'category', 'status_code'
)
GROUP BY ALL
