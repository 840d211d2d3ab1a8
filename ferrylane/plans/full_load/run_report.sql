SELECT entity, rule, severity, count(*) AS records,
    array_to_string(list(source_key ORDER BY source_key)[:3], ',') AS examples
FROM {{broken_rules}}
GROUP BY entity, rule, severity
