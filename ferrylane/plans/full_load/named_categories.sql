-- Each category with its commonest trimmed spelling.
SELECT lower(name) AS category_key, name
FROM (SELECT trim(category, ' ') AS name, count(*) AS votes FROM legacy_products GROUP BY ALL)
WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY votes DESC, name) = 1
