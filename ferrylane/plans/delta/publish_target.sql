WITH records AS {{records_after_delta}}, sums AS (
    SELECT order_no, count(*) AS line_count, count(DISTINCT sku) AS sku_count,
        sum(qty::HUGEINT * unit_price_cents) AS cents
    FROM {{migrate_delta}} GROUP BY order_no
)
SELECT if(r.kind = 'orders', 'order', r.kind) AS entity, r.record_key AS source_key,
    c.email, c.active,
    if(r.kind = 'customer', a.street || ', ' || a.zip || ' ' || a.city, NULL) AS address,
    lower(r.category_name) AS category_key,
    if(r.kind = 'orders', coalesce(line_count, 0), NULL) AS line_count,
    if(r.kind = 'orders', coalesce(sku_count, 0), NULL) AS sku_count,
    if(r.kind = 'orders', coalesce(cents, 0), r.price_cents)::DECIMAL(38, 0) AS cents
FROM records r
LEFT JOIN (FROM records WHERE kind = 'customer') c ON c.legacy_cust_no = r.legacy_cust_no
LEFT JOIN (FROM records WHERE kind = 'address') a ON a.legacy_cust_no = r.legacy_cust_no
LEFT JOIN sums ON sums.order_no = r.order_no
WHERE r.kind IN ('customer', 'product', 'orders')
