WITH spellings AS (
    SELECT lower(trim(category, ' ')) AS category_key, category, count(*) AS products
    FROM legacy_products
    GROUP BY ALL
)
SELECT category_key, row_number() OVER (ORDER BY name) AS category_id, name,
    sum(products)::BIGINT AS product_count,
    string_agg('"' || category || '"', ', ' ORDER BY category) AS as_written
FROM {{named_categories}} JOIN spellings USING (category_key)
GROUP BY category_key, name
