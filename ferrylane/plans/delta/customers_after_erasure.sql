-- The target's customers after an erasure, with null for the two placeholders.
WITH loaded AS (
    SELECT *, legacy_cust_no NOT IN (SELECT cust_no FROM later_customers) AS erased,
        legacy_cust_no IN (SELECT legacy_cust_no FROM {{stage_addresses}}) AS had_address
    FROM {{stage_customers}}
)
SELECT legacy_cust_no, if(erased, NULL, email) AS email, if(erased, NULL, first_name) AS first_name,
    if(erased, NULL, last_name) AS last_name, if(erased, NULL, phone) AS phone,
    country_code, created_on, active AND NOT erased AS active,
    had_address AND NOT erased AS has_address, erased
FROM loaded
