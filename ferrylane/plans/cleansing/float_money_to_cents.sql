WITH scaled AS (
    SELECT order_id, price * 100 AS x,
        try_cast(if(abs(x - trunc(x)) = 0.5, 2 * round(x / 2), round(x)) AS BIGINT) AS price_cents
    FROM shop_orders
)
SELECT order_id, price_cents, coalesce(abs(x - price_cents) < 0.5, false) AS proven FROM scaled
