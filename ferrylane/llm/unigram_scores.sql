-- Each text's token counts, and its log probability under unigram counts plus one half.
WITH tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(words, ' end')) AS token
    FROM (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(crc % 5 = 1, false) AS held_out,
            regexp_extract_all(translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x20\x09-\x0D]+') AS words
        FROM documents LEFT JOIN {{id_checksums}} USING (doc_id)
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5)
        / (SELECT coalesce(sum(seen), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
