SELECT 'customer' AS entity, legacy_cust_no::VARCHAR AS source_key, 'deactivated' AS action,
    0::BIGINT AS lines_removed
FROM {{stage_customers}} WHERE legacy_cust_no NOT IN (SELECT cust_no FROM later_customers)
UNION ALL SELECT 'product', sku, 'kept', 0
FROM {{stage_products}} ANTI JOIN later_products USING (sku)
UNION ALL
SELECT 'order', order_no, if(count(later.updated_at) = 0, 'deleted', 'trimmed'),
    count(*) - count(later.updated_at) AS removed
FROM {{accepted_lines}} LEFT JOIN later_order_lines later USING (order_no, line_no)
GROUP BY order_no HAVING removed > 0
