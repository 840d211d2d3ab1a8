-- The true numbers that the distinct-value profile estimates.
SELECT table_name, column_name, count(present) AS row_count, count(raw_value) AS filled_count,
    count(DISTINCT raw_value) AS distinct_count
FROM {{legacy_cells}}
GROUP BY ALL
