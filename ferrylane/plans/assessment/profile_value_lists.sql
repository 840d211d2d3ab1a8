WITH listed AS (
    SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS normalized,
        count(DISTINCT source_key) AS records
    FROM {{legacy_cells}}
    WHERE present AND column_name IN ('country', 'active', 'category', 'status_code')
    GROUP BY ALL
)
SELECT listed.*, count(raw_value) OVER (PARTITION BY column_name, normalized) AS spellings, new_code
FROM listed
LEFT JOIN code_map ON old_code = normalized
    AND entity = CASE column_name WHEN 'country' THEN 'country'
        WHEN 'status_code' THEN 'order_status' END
