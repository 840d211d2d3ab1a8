WITH RECURSIVE holders AS (
    SELECT cust_no, unnest([if(email_ok, 'email ' || folded_email, NULL), clean_phone]) AS link
    FROM {{validated_customers}}
), links AS (
    SELECT DISTINCT a.cust_no, b.cust_no AS neighbour FROM holders a JOIN holders b USING (link)
), reached(cust_no, origin) AS (
    SELECT cust_no, cust_no FROM legacy_customers
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (cust_no) WHERE origin < neighbour
)
SELECT cust_no, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY cust_no
