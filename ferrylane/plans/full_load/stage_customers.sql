WITH survivors AS (
    SELECT *, regexp_split_to_array(trim(full_name, ' '), '[\s\v]+') AS words,
        len(words) > 1 AND words[-1] <> '' AS has_last_name
    FROM {{validated_customers}}
    WHERE NOT rejected AND cust_no = survivor_cust_no
)
SELECT cust_no AS legacy_cust_no, folded_email AS email,
    array_to_string(if(has_last_name, words[:-2], words), ' ') AS first_name,
    if(has_last_name, words[-1], NULL) AS last_name,
    coalesce(clean_phone, group_phone) AS phone,
    country_code, created_on, active IS NOT DISTINCT FROM 'A' AS active
FROM survivors
