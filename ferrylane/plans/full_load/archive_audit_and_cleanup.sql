WITH rules AS (
    SELECT entity, source_key, string_agg(rule, ',' ORDER BY rule) AS rules
    FROM {{broken_rules}}
    GROUP BY ALL
), merged AS (
    SELECT 'customer' AS entity, cust_no::VARCHAR AS source_key, true AS is_merged
    FROM {{stage_customer_aliases}}
    WHERE cust_no <> survivor_cust_no
)
SELECT entity, source_key,
    CASE WHEN rejected THEN 'rejected' WHEN is_merged THEN 'merged' ELSE 'loaded' END AS fate, rules
FROM {{validated_records}} v
LEFT JOIN rules USING (entity, source_key)
LEFT JOIN merged USING (entity, source_key)
WHERE v.rejected OR (SELECT bool_and(ok) FROM {{validate_gate}})
