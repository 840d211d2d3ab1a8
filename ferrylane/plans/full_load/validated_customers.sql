-- Every old customer with its parsed values, its survivor, and whether it is rejected.
WITH cleaned AS (
    SELECT *,
        lower(trim(email, ' ')) AS folded_email,
        regexp_replace(trim(created, ' '), '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1') AS iso_date,
        regexp_replace(phone, '\D', '', 'g') AS digits,
        CASE
            WHEN starts_with(trim(phone, ' '), '+') THEN '+' || digits
            WHEN length(digits) = 10 AND NOT starts_with(digits, '0') THEN '+1' || digits
        END AS dialled,
        regexp_extract(
            trim(address, ' '), '(?s)^(.+?),[\s\v]*(\d{4,6})[\s\v]+(.+)$', ['street', 'zip', 'city']
        ) AS place
    FROM legacy_customers
), parsed AS (
    SELECT c.*,
        coalesce(regexp_full_match(folded_email, '[^@\s\v]+@[^@\s\v]+\.[a-z]{2,}'), false)
            AS email_ok,
        if(regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') AND iso_date >= '0001',
            try_cast(iso_date AS DATE), NULL) AS created_on,
        if(regexp_full_match(dialled, '\+[1-9]\d{7,14}'), dialled, NULL) AS clean_phone,
        coalesce(place.zip <> '', false) AS address_ok,
        m.new_code AS country_code,
        NOT email_ok OR created_on IS NULL OR country_code IS NULL AS rejected
    FROM cleaned c
    LEFT JOIN code_map m ON m.entity = 'country' AND m.old_code = lower(trim(c.country, ' '))
)
SELECT *,
    first_value(cust_no) OVER (person ORDER BY created_on, cust_no) AS survivor_cust_no,
    count(*) OVER person AS group_size,
    arg_min(clean_phone, cust_no) OVER person AS group_phone
FROM parsed
WINDOW person AS (PARTITION BY folded_email, rejected)
