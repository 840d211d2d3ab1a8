WITH shapes AS (
    SELECT table_name || '.' || column_name AS full_name,
        coalesce(regexp_replace(regexp_replace(raw_value, '[A-Za-z]', 'A', 'g'), '\d', '9', 'g'),
            '<NULL>') AS shape,
        count(*) AS row_count, min(raw_value) AS example
    FROM {{legacy_cells}}
    WHERE present AND column_name IN ('created', 'phone', 'price', 'order_date', 'qty')
    GROUP BY ALL
)
SELECT full_name AS column_name, shape,
    (row_number() OVER (PARTITION BY full_name ORDER BY row_count DESC, shape))::INTEGER AS place,
    row_count, example
FROM shapes
QUALIFY place <= 6
