SELECT
    CASE WHEN created_at < '2026-07-01' THEN 'legacy' WHEN created_at >= '2027-02-01' THEN 'default'
        ELSE strftime(created_at, '%Y_%m') END AS partition_name,
    count(DISTINCT event_id) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM shop_events
GROUP BY partition_name
