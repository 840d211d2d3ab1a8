WITH split AS (
    SELECT file_no, line_no,
        unnest(regexp_extract(line_text || ';', '^' || repeat('("(?:[^"]|"")*"|[^";]*);', 3) || '$',
            ['sku', 'price', 'updated_by']))
    FROM import_lines
    WHERE feed = 'prices' AND line_no <> 1
), unquoted AS (
    SELECT file_no, line_no,
        replace(
            regexp_replace(COLUMNS(* EXCLUDE (file_no, line_no)), '(?s)^"(.*)"$', '\1'), '""', '"'
        )
    FROM split
)
SELECT sku, price::DECIMAL(10, 2) AS price, nullif(updated_by, '') AS updated_by, file_no
FROM unquoted u
WHERE sku <> '' AND regexp_full_match(u.price, '\d{1,8}(\.\d\d?)?')
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY file_no DESC, line_no DESC) = 1
