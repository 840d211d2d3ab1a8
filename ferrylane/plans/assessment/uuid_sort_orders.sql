WITH ids AS (
    SELECT account_id, string_split(lower(public_id), '-') AS g,
        regexp_full_match(public_id,
            '[[:xdigit:]]{8}-[[:xdigit:]]{4}-[[:xdigit:]]{4}-[[:xdigit:]]{4}-[[:xdigit:]]{12}'
        ) AS well_formed
    FROM shop_accounts
    WHERE public_id IS NOT NULL
)
SELECT account_id, well_formed,
    row_number() OVER (ORDER BY g[1], g[2], g[3], g[4], g[5], account_id) AS text_position,
    row_number() OVER (ORDER BY g[5], g[4], g[3], g[2], g[1], account_id) AS last_group_position
FROM ids WHERE well_formed
UNION ALL SELECT account_id, false, NULL, NULL FROM ids WHERE NOT well_formed
