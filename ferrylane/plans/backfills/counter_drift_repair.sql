SELECT account_id, c.orders_count AS cached_count, c.last_order_at AS cached_last_at,
    t.orders_count, t.last_order_at
FROM {{counter_cache_backfill}} c JOIN {{stream_order_counters}} t USING (account_id)
WHERE c.orders_count <> t.orders_count OR c.last_order_at IS DISTINCT FROM t.last_order_at
