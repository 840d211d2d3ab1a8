SELECT order_no, any_value(cust_no) AS cust_no, any_value(order_date) AS order_date,
    count(*) AS line_count, count(DISTINCT (sku, qty, unit_price)) AS distinct_lines,
    coalesce(sum(cents), 0)::DECIMAL(38, 0) AS total_cents
FROM {{parsed_lines}} l
GROUP BY order_no
HAVING count(DISTINCT (l.cust_no, l.order_date)) = 1
