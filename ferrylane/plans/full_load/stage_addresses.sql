SELECT cust_no AS legacy_cust_no, place.street AS street, place.zip AS zip, place.city AS city
FROM {{validated_customers}}
WHERE NOT rejected AND cust_no = survivor_cust_no AND address_ok
