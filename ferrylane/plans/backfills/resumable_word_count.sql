WITH counted AS (
    SELECT doc_id,
        if(trim(text, ' ') = '', 0, len(regexp_split_to_array(trim(text, ' '), '[\s\v]+')))::INTEGER
            AS word_count,
        if(doc_id > 0, (doc_id - 1) // 20000 + 1, doc_id // 20000) AS batch_no
    FROM documents
)
SELECT *, if(batch_no = min(batch_no) OVER (), 1, 2) AS attempt FROM counted
