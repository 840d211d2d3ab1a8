SELECT o_orderkey,
    if(o_orderdate < (max(o_orderdate) OVER ())::DATE - INTERVAL 2 YEAR, 'archive', 'hot')
        AS tier,
    coalesce(lines, 0) AS line_count
FROM orders
LEFT JOIN (SELECT l_orderkey, count(*) AS lines FROM lineitem GROUP BY ALL)
    ON l_orderkey = o_orderkey
