-- The delivered catalog lines in their fields; the sku is null when a line is malformed.
WITH split AS (
    SELECT file_no, line_no,
        unnest(regexp_extract(line_text || ';', '^' || repeat('("(?:[^"]|"")*"|[^";]*);', 4) || '$',
            ['sku', 'title', 'category', 'price']))
    FROM import_lines
    WHERE feed = 'catalog' AND line_no <> 1
), unquoted AS (
    SELECT file_no, line_no,
        replace(
            regexp_replace(COLUMNS(* EXCLUDE (file_no, line_no)), '(?s)^"(.*)"$', '\1'), '""', '"'
        )
    FROM split
)
SELECT * REPLACE (
    if(sku <> '' AND title <> '' AND regexp_full_match(price, '\d{1,10}(\.\d\d?)?'), sku, NULL)
        AS sku
)
FROM unquoted
