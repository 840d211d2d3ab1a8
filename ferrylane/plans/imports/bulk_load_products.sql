SELECT sku, title, name AS category_name, try_cast(price AS DECIMAL(12, 2)) AS price
FROM {{catalog_lines}}
ANTI JOIN {{bulk_load_precheck}} USING (file_no, line_no)
JOIN {{named_categories}} ON category_key = lower(trim(category, ' '))
