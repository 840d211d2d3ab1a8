WITH earlier AS {{assessed_buckets}}, later AS (
    WITH legacy_customers AS (FROM later_customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM later_order_lines)
    FROM {{assessed_buckets}}
)
SELECT full_name AS column_name, bucket,
    coalesce(earlier.row_count, 0) AS rows_before, coalesce(later.row_count, 0) AS rows_now,
    CASE WHEN rows_before = 0 THEN 'new' WHEN rows_now = 0 THEN 'gone' ELSE 'kept' END AS drift,
    rows_before / nullif(sum(earlier.row_count) OVER (PARTITION BY full_name), 0) AS share_before,
    rows_now / nullif(sum(later.row_count) OVER (PARTITION BY full_name), 0) AS share_now
FROM earlier FULL JOIN later USING (full_name, bucket)
