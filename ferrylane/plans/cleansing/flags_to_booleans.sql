SELECT cust_no,
    CASE
        WHEN regexp_full_match(active, '(?i) *(a|1|y|yes|t|true) *') THEN true
        WHEN regexp_full_match(active, '(?i) *(i|0|n|no|f|false) *') THEN false
    END AS is_active,
    active IS NOT NULL AND is_active IS NULL AS unreadable
FROM legacy_customers
