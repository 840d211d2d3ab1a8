SELECT order_no, count(DISTINCT cust_no) AS customers, count(DISTINCT order_date) AS dates,
    count(DISTINCT status_code) AS statuses, count(*) AS line_count
FROM legacy_order_lines
GROUP BY order_no
HAVING customers > 1 OR dates > 1 OR statuses > 1
