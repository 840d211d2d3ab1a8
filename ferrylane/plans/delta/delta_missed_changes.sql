WITH unseen AS (
    SELECT table_name, source_key, line AS line_no, on_both_sides,
        string_agg(column_name, ',' ORDER BY column_name)
            FILTER (old_value IS DISTINCT FROM new_value) AS edited
    FROM {{paired_cells}}
    WHERE table_name <> 'products' AND column_name <> 'updated_at' AND source_key IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, source_key, line_no, if(on_both_sides, 'silent_update', 'late_insert') AS reason,
    if(on_both_sides, edited, NULL) AS changed_columns
FROM unseen ANTI JOIN {{delta_extract}} USING (table_name, source_key, line_no)
WHERE edited IS NOT NULL
