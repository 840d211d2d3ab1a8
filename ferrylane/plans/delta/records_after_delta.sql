-- The target after the first load and the delta, under the old keys; order lines are left out.
WITH customers AS {{current_customers}}, lines AS {{current_lines}},
first_load AS {{loadable_records}}, delta_gate AS (
    WITH legacy_customers AS (FROM customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM lines)
    SELECT bool_and(ok) FROM {{validate_gate}}
), second_load AS (
    WITH legacy_customers AS (FROM customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM lines)
    FROM {{loadable_records}}
)
FROM second_load
UNION ALL
SELECT * REPLACE (
    active AND (NOT (FROM delta_gate) OR legacy_cust_no IN (SELECT cust_no FROM customers))
        AS active
)
FROM first_load ANTI JOIN second_load USING (kind, record_key)
WHERE kind <> 'orders' OR NOT (FROM delta_gate) OR order_no IN (SELECT order_no FROM lines)
