WITH names AS (
    SELECT account_id, regexp_split_to_array(trim(full_name, ' '), '[\s\v]+') AS words,
        len(words) > 1 AND words[-1] <> '' AS has_last_name
    FROM shop_accounts
)
SELECT account_id, array_to_string(if(has_last_name, words[:-2], words), ' ') AS first_name,
    if(has_last_name, words[-1], NULL) AS last_name, array_to_string(words, ' ') AS display_name
FROM names
