WITH lines AS (
    SELECT *, concat_ws('|', order_no, line_no, sku, qty) AS line
    FROM (SELECT true AS is_old, * FROM legacy_order_lines
        UNION ALL SELECT false, * FROM later_order_lines)
)
SELECT order_no,
    md5(string_agg(line, ',' ORDER BY line_no) FILTER (is_old)) AS old_md5,
    md5(string_agg(line, ',' ORDER BY line_no) FILTER (NOT is_old)) AS new_md5
FROM lines
GROUP BY order_no
HAVING old_md5 IS DISTINCT FROM new_md5
