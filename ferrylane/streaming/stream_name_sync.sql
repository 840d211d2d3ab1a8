WITH deciding AS (
    SELECT account_id, name_row.*,
        if(coalesce(name_row.first_name, name_row.last_name) IS NULL, 'old', 'new') AS writer
    FROM shop_events SEMI JOIN shop_accounts USING (account_id)
    WHERE kind = 'name_write'
        AND coalesce(name_row.full_name, name_row.first_name, name_row.last_name) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_id DESC) = 1
), whole_names AS (
    SELECT account_id, full_name, writer FROM deciding WHERE writer = 'old'
    UNION ALL SELECT account_id, full_name, 'backfill'
    FROM shop_accounts ANTI JOIN deciding USING (account_id)
)
SELECT account_id, full_name, first_name, last_name, writer
FROM whole_names
JOIN (WITH shop_accounts AS (FROM whole_names) FROM {{split_full_name}}) USING (account_id)
UNION ALL SELECT account_id, concat_ws(' ', first_name, last_name), first_name, last_name, writer
FROM deciding WHERE writer = 'new'
