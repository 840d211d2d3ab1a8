-- Each record of any entity with the rules that reject it; null if it is accepted.
SELECT entity, source_key, string_agg(rule, ',' ORDER BY rule) FILTER (severity = 'REJECT') AS rules
FROM {{validated_records}} LEFT JOIN {{broken_rules}} USING (entity, source_key)
GROUP BY ALL
