-- The measures of each text that come before any line rule.
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no,
        unnest([{'at': n, 'three': words[n:n + 2]} FOR n IN range(1, len(words) - 1)]) AS w
    FROM split
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT row_no, unnest([w.at, w.at + 1, w.at + 2]) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, w.three) > 1)
    )
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row_no)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
