WITH keys AS (
    SELECT 'nation' AS table_name, n_nationkey AS key, true AS present FROM nation
    UNION ALL SELECT 'customer', c_nationkey, true FROM customer
    UNION ALL SELECT 'supplier', s_nationkey, true FROM supplier
)
SELECT table_name, 'bigint' AS key_type, count(present) AS row_count,
    count(present) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
    max(key)::BIGINT AS max_key,
    count(key) FILTER (NOT EXISTS (FROM nation WHERE n_nationkey = key)) AS orphan_rows
FROM (VALUES ('nation'), ('customer'), ('supplier')) names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
