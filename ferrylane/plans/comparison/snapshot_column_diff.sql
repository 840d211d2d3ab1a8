SELECT table_name, column_name, count(*) FILTER (on_both_sides) AS compared,
    count(*) FILTER (on_both_sides AND old_value IS DISTINCT FROM new_value) AS differing,
    count(old_value) FILTER (on_both_sides AND new_value IS NULL) AS became_null,
    count(new_value) FILTER (on_both_sides AND old_value IS NULL) AS became_filled
FROM {{paired_cells}}
WHERE table_name || '.' || column_name
    NOT IN ('customers.cust_no', 'products.sku', 'order_lines.order_no', 'order_lines.line_no')
GROUP BY ALL
