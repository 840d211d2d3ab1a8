WITH customers AS {{current_customers}}, lines AS {{current_lines}},
first_gate AS (SELECT bool_and(ok) FROM {{validate_gate}}), rates AS (
    WITH legacy_customers AS (FROM customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM lines)
    FROM {{validate_gate}}
), last_gate AS (
    SELECT bool_and(ok) FROM rates
), customer_versions AS (
    SELECT legacy_cust_no, 1 AS version,
        active AND (NOT (FROM last_gate) OR legacy_cust_no IN (SELECT cust_no FROM customers))
            AS active
    FROM {{stage_customers}} WHERE (FROM first_gate)
    UNION ALL (
        WITH legacy_customers AS (FROM customers)
        SELECT legacy_cust_no, 2, active FROM {{stage_customers}} WHERE (FROM last_gate)
    )
), catalog AS (
    SELECT sku FROM {{stage_products}} WHERE (FROM first_gate)
    UNION (
        WITH legacy_products AS (FROM later_products)
        SELECT sku FROM {{stage_products}} WHERE (FROM last_gate)
    )
), smoke(check_name, actual) AS (
    SELECT 'smoke_login', count(*) FILTER (active)
    FROM (SELECT arg_max(active, version) AS active FROM customer_versions GROUP BY legacy_cust_no)
    UNION ALL SELECT 'smoke_history', count(DISTINCT legacy_cust_no) FROM {{migrate_delta}}
    UNION ALL SELECT 'smoke_catalog', count(*) FROM catalog
    UNION ALL SELECT 'smoke_write', (EXISTS (FROM customer_versions) AND EXISTS (FROM catalog))::INT
), criteria AS (
    SELECT *, actual > 0 AS ok FROM smoke
    UNION ALL SELECT 'late_rows', 0, true
    UNION ALL SELECT 'rejected_' || entity, rejected, ok FROM rates
)
FROM criteria
UNION ALL SELECT 'go', count(*) FILTER (NOT ok), bool_and(ok) FROM criteria
