-- The old customers with the delta applied.
WITH changed AS {{changed_customers}}
FROM legacy_customers SEMI JOIN later_customers USING (cust_no) ANTI JOIN changed USING (cust_no)
UNION ALL FROM changed
