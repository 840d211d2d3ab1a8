WITH digits AS (
    SELECT *,
        CASE WHEN abs(price) < 0.001 THEN 0
            WHEN abs(price) < 1e11 THEN printf('%.15g', price)::DECIMAL(38, 20) END AS trusted
    FROM shop_orders
)
SELECT order_id, if(abs(trusted) < 9999999999.995, trusted::DECIMAL(12, 2), NULL) AS unit_price,
    try_cast(quantity * unit_price::DECIMAL(38, 2) AS DECIMAL(12, 2)) AS line_total,
    sku || ' x ' || quantity AS line_label
FROM digits
