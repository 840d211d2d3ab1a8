-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH records AS (
    SELECT cust_no, folded_email, place.zip AS zip, lower(place.city) AS city,
        lower(place.street) AS street,
        trim(regexp_replace(lower(full_name), '[\s\v]+', ' ', 'g'), ' ') AS name
    FROM {{validated_customers}}
    WHERE address_ok AND name <> ''
), pairs AS (
    SELECT a, b,
        array_to_string(list_distinct(regexp_extract_all(
            a.name || b.name || a.street || b.street, '(?s).')), '') AS alphabet,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM records a JOIN records b ON a.zip = b.zip AND a.city = b.city AND a.cust_no < b.cust_no
)
SELECT a.cust_no AS cust_no_a, b.cust_no AS cust_no_b,
    levenshtein(translate(a.name, alphabet, bytes), translate(b.name, alphabet, bytes))::INT
        AS name_distance,
    levenshtein(translate(a.street, alphabet, bytes), translate(b.street, alphabet, bytes))::INT
        AS street_distance,
    coalesce(a.folded_email = b.folded_email, false) AS same_email
FROM pairs
WHERE name_distance + street_distance <= 2
