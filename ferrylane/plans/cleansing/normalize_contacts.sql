WITH cleaned AS (
    SELECT *, lower(trim(email, ' ')) AS new_email,
        regexp_replace(trim(full_name, ' '), '[\s\v]+', ' ', 'g') AS new_name,
        regexp_replace(phone, '\D', '', 'g') AS digits,
        CASE
            WHEN starts_with(trim(phone, ' '), '+') THEN '+' || digits
            WHEN starts_with(digits, '00') THEN '+' || digits[3:]
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN '+' || digits
            WHEN length(digits) = 10 THEN '+1' || digits
        END AS dialled,
        if(regexp_full_match(dialled, '\+[1-9]\d{7,14}'), dialled, NULL) AS new_phone
    FROM shop_accounts
)
SELECT account_id, new_email AS email, new_name AS full_name, new_phone AS phone,
    if(c.phone IS DISTINCT FROM new_phone, c.phone, NULL) AS phone_raw,
    (c.email, c.full_name, c.phone) IS DISTINCT FROM (new_email, new_name, new_phone) AS changed,
    count(new_email) OVER (PARTITION BY new_email) > 1 AS collides
FROM cleaned c
