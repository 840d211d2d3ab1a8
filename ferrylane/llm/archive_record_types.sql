-- Which page is the response for its payload, and which pages revisit it.
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    if(row_number() OVER same_payload = 1, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', first(page_id) OVER same_payload, NULL) AS refers_to
FROM pages
WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
