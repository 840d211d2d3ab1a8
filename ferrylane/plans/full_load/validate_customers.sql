WITH c AS {{validated_customers}}
SELECT cust_no, 'email_format' AS rule, 'email' AS column_name, email AS raw_value,
    'REJECT' AS severity
FROM c WHERE NOT email_ok
UNION ALL SELECT cust_no, 'date_format', 'created', created, 'REJECT'
FROM c WHERE created_on IS NULL
UNION ALL SELECT cust_no, 'unmapped_country', 'country', country, 'REJECT'
FROM c WHERE country_code IS NULL
UNION ALL SELECT cust_no, 'address_format', 'address', address, 'WARN'
FROM c WHERE address IS NOT NULL AND NOT address_ok
UNION ALL SELECT cust_no, 'phone_format', 'phone', phone, 'WARN'
FROM c WHERE phone IS NOT NULL AND clean_phone IS NULL
