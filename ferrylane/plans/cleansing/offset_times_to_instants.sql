WITH parts AS (
    SELECT DISTINCT event_id,
        unnest(regexp_extract(client_time,
            '^(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(?:Z|([+-])(\d\d):(\d\d))$',
            ['day', 'clock', 'sign', 'hours', 'minutes']))
    FROM shop_events
    WHERE client_time IS NOT NULL
), readings AS (
    SELECT event_id, try_cast(day || ' ' || clock AS TIMESTAMP) AS wall_clock,
        coalesce(try_cast(sign || hours AS INT) * 60 + try_cast(sign || minutes AS INT), 0) AS east,
        if(day BETWEEN '1900' AND '3' AND clock < '24' AND clock[7:] < '60'
            AND coalesce(minutes, '') < '60' AND abs(east) <= 14 * 60,
            timezone('UTC', wall_clock - to_minutes(east)), NULL) AS instant
    FROM parts
)
SELECT event_id, instant, if(instant IS NULL, NULL, east) AS offset_minutes,
    timezone('America/New_York', instant) AS new_york_time
FROM readings
