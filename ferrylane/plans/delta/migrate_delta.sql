WITH customers AS {{current_customers}}, lines AS {{current_lines}},
first_load AS (SELECT * EXCLUDE (email, category_name) FROM {{migrate_full}}), delta_gate AS (
    WITH legacy_customers AS (FROM customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM lines)
    SELECT bool_and(ok) FROM {{validate_gate}}
), second_load AS (
    WITH legacy_customers AS (FROM customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM lines)
    SELECT * EXCLUDE (email, category_name) FROM {{accepted_lines}} WHERE (FROM delta_gate)
)
SELECT s.*,
    CASE WHEN f.order_no IS NULL THEN 'insert'
        WHEN s IS DISTINCT FROM f THEN 'update' ELSE 'same' END AS action
FROM second_load s LEFT JOIN first_load f ON f.order_no = s.order_no AND f.line_no = s.line_no
UNION ALL
SELECT f.*, 'same'
FROM first_load f ANTI JOIN second_load USING (order_no, line_no)
WHERE NOT (FROM delta_gate)
    OR EXISTS (FROM lines WHERE lines.order_no = f.order_no AND lines.line_no = f.line_no)
