-- Each later product's category, with its id if the starting lookup has it.
SELECT sku, category_key, category_id, category_key IS NOT NULL AND category_id IS NULL AS is_new
FROM (SELECT sku, nullif(lower(trim(category, ' ')), '') AS category_key FROM later_products)
LEFT JOIN {{category_lookup}} USING (category_key)
