-- Every value of the later tables beside the legacy value in the same place, if there is one.
WITH earlier AS {{legacy_cells}}, later AS (
    WITH legacy_customers AS (FROM later_customers),
        legacy_products AS (FROM later_products),
        legacy_order_lines AS (FROM later_order_lines)
    FROM {{legacy_cells}}
)
SELECT table_name, source_key, line, column_name, earlier.present IS NOT NULL AS on_both_sides,
    earlier.raw_value AS old_value, later.raw_value AS new_value
FROM later LEFT JOIN earlier USING (table_name, source_key, line, column_name)
