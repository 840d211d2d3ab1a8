WITH lines AS {{catalog_lines}}
SELECT file_no, line_no, 'malformed' AS problem, sku FROM lines WHERE sku IS NULL
UNION ALL SELECT file_no, line_no, 'unknown_category', sku FROM lines
WHERE sku IS NOT NULL
    AND lower(trim(category, ' ')) NOT IN (SELECT category_key FROM {{named_categories}})
UNION ALL SELECT file_no, line_no, 'existing_sku', sku FROM lines
WHERE sku IN (SELECT sku FROM legacy_products)
UNION ALL SELECT file_no, line_no, 'duplicate_sku', sku FROM lines
QUALIFY count(sku) OVER (PARTITION BY sku) > 1
