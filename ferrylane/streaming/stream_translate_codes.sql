SELECT order_no, line_no, status_code, new_code AS status,
    if(new_code IS NULL, 'unmapped', 'translated') AS sink
FROM legacy_order_lines
LEFT JOIN code_map ON entity = 'order_status' AND old_code = lower(trim(status_code, ' '))
