-- Old keys stand in for the ids. Parents are never removed, so no id can lack its parent.
WITH records AS (
    SELECT *, legacy_cust_no AS customer_id, category_name AS category_id
        FROM {{records_after_delta}}
    UNION ALL BY NAME
    SELECT 'order_line' AS kind, order_no AS order_id, sku AS product_id, * FROM {{migrate_delta}}
), model AS (
    SELECT kind AS table_name, unnest(map_keys(limits)) AS column_name,
        unnest(map_values(limits)) AS most
    FROM (VALUES
        ('customer', MAP {'email': 255, 'first_name': 100, 'last_name': 100, 'phone': 20,
            'country_code': 2, 'created_on': 0, 'active': 0, 'legacy_cust_no': 0}),
        ('address', MAP {'customer_id': 0, 'street': 200, 'zip': 10, 'city': 100}),
        ('category', MAP {'name': 100}),
        ('product', MAP {'sku': 20, 'title': 200, 'category_id': 0, 'price_cents': 0}),
        ('orders', MAP {'order_no': 20, 'customer_id': 0, 'order_date': 0, 'status': 20}),
        ('order_line', MAP {'order_id': 0, 'line_no': 0, 'product_id': 0, 'qty': 0,
            'unit_price_cents': 0})
    ) AS declared (kind, limits)
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY kind, column_name, value, within_order) AS holders
    FROM (SELECT COLUMNS(*)::VARCHAR, order_id AS within_order FROM records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (kind, within_order))))
), rules AS (
    SELECT *, unnest([
        if(most > 0, 'length', NULL),
        if(column_name IN ('last_name', 'phone', 'legacy_cust_no'), NULL, 'not_null'),
        if(column_name IN ('email', 'legacy_cust_no', 'name', 'sku', 'order_no', 'line_no')
            OR (table_name, column_name) = ('address', 'customer_id'), 'unique', NULL),
        if(ends_with(column_name, '_id') OR column_name = 'country_code', 'reference', NULL),
        if(ends_with(column_name, '_cents') OR column_name IN ('qty', 'phone', 'status'),
            'check', NULL)
    ]) AS rule
    FROM model
)
SELECT table_name, r.column_name, rule, count(kind) AS checked,
    count(kind) FILTER (CASE WHEN value IS NULL THEN rule = 'not_null'
        WHEN rule = 'length' THEN length(value) > most
        WHEN rule = 'unique' THEN holders > 1
        WHEN rule = 'reference' THEN r.column_name = 'country_code'
            AND value NOT IN (SELECT new_code FROM code_map WHERE entity = 'country')
        WHEN rule = 'check' THEN CASE r.column_name
            WHEN 'phone' THEN NOT regexp_full_match(value, '\+[1-9][0-9]{7,14}')
            WHEN 'status' THEN value NOT IN ('new', 'paid', 'shipped', 'cancelled')
            ELSE try_cast(value AS BIGINT) <= 0 END
    END) AS violations,
    violations = 0 AS ok
FROM rules r LEFT JOIN cells c ON kind = table_name AND c.column_name = r.column_name
WHERE rule IS NOT NULL
GROUP BY table_name, r.column_name, rule
