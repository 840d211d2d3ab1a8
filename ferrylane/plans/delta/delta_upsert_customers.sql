WITH loaded AS {{stage_customers}}, state AS {{current_customers}}, staged AS (
    WITH legacy_customers AS (FROM state) FROM {{stage_customers}}
), left_behind AS (
    SELECT *, legacy_cust_no NOT IN (SELECT cust_no FROM later_customers) AS deleted
    FROM loaded ANTI JOIN staged USING (legacy_cust_no)
)
SELECT s.*,
    CASE WHEN l.legacy_cust_no IS NULL THEN 'insert'
        WHEN s IS DISTINCT FROM l THEN 'update' ELSE 'same' END AS action
FROM staged s LEFT JOIN loaded l ON l.legacy_cust_no = s.legacy_cust_no
UNION ALL
SELECT * EXCLUDE (deleted) REPLACE (active AND NOT deleted AS active),
    if(b.active AND deleted, 'deactivate', 'same')
FROM left_behind b
