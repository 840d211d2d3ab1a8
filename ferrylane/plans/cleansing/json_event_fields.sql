-- DuckDB finds the first of repeated keys, so the members are listed and the last one is taken.
-- It also accepts NaN and trailing commas, which are ruled out on the text between the strings.
WITH payloads AS (
    SELECT DISTINCT event_id, payload,
        json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) AS is_valid
    FROM shop_events
    WHERE payload IS NOT NULL
), members AS (
    SELECT event_id, m.key, arg_max(m.type, m.id) AS type, arg_max(m.value, m.id) AS value
    FROM payloads, json_each(if(is_valid, payload, '{}')) m
    GROUP BY ALL
), user_names AS (
    SELECT event_id, last(if(u.type = 'VARCHAR', u.value ->> '$', NULL) ORDER BY u.id) AS user_name
    FROM members, json_each(members.value) u
    WHERE members.key = 'user' AND members.type = 'OBJECT' AND u.key = 'name'
    GROUP BY event_id
), fields AS (
    SELECT event_id,
        max(value ->> '$') FILTER (key = 'type' AND type = 'VARCHAR') AS event_type,
        bool_or(list_has_all(value ->> '$[*]', ['app', 'promo'])) FILTER (key = 'tags')
            AS app_promo,
        bool_or(key = 'amount') AS has_amount
    FROM members
    GROUP BY event_id
)
SELECT event_id, is_valid, event_type, user_name, coalesce(app_promo, false) AS app_promo,
    coalesce(has_amount, false) AS has_amount
FROM payloads LEFT JOIN fields USING (event_id) LEFT JOIN user_names USING (event_id)
