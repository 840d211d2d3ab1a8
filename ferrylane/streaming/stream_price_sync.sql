WITH converted AS (
    WITH shop_orders AS (
        SELECT DISTINCT write_id AS order_id, price, 1 AS quantity, '' AS sku FROM price_writes
    )
    SELECT order_id AS write_id, unit_price AS converted FROM {{retype_price_with_totals}}
), steps AS (
    SELECT order_id, NULL::BIGINT AS write_id, price, unit_price, unit_price AS converted
    FROM shop_orders JOIN {{retype_price_with_totals}} USING (order_id)
    UNION ALL SELECT DISTINCT order_id, write_id, price, unit_price, converted
    FROM price_writes JOIN converted USING (write_id)
    WHERE if(price IS NULL, unit_price, converted) IS NOT NULL
), logs AS (
    SELECT order_id, list(steps ORDER BY write_id NULLS FIRST) AS log, log[1] AS head
    FROM steps GROUP BY order_id
), folded AS (
    SELECT unnest(list_reduce(
        [struct_update(head, price := coalesce(head.price, head.unit_price::DOUBLE),
            unit_price := coalesce(head.unit_price, head.converted),
            converted := if(head.price IS NULL, head.unit_price, head.converted))] || log[2:],
        lambda held, w: CASE
            WHEN w.unit_price IS NOT NULL AND w.unit_price IS DISTINCT FROM held.unit_price
                THEN struct_update(w, price := w.unit_price::DOUBLE, converted := w.unit_price)
            WHEN w.price <> held.price THEN struct_update(w, unit_price := w.converted)
            ELSE held END
    ))
    FROM logs
)
SELECT order_id, price, unit_price, write_id AS last_write_id,
    coalesce(unit_price = converted, false) AS in_step
FROM folded
