SELECT doc_id, source, quality, toxic, coalesce(quality, toxic) IS NOT NULL AS in_view
FROM documents LEFT JOIN labels USING (doc_id)
