SELECT table_name, column_name, count(present) AS row_count,
    count(present) - count(raw_value) AS null_count,
    if(column_name = 'updated_at', NULL, coalesce(sum(length(raw_value)), 0))::BIGINT AS char_count,
    CASE table_name
        WHEN 'customers' THEN (SELECT max(updated_at) FROM legacy_customers)
        WHEN 'order_lines' THEN (SELECT max(updated_at) FROM legacy_order_lines)
    END AS watermark
FROM {{legacy_cells}}
GROUP BY table_name, column_name
