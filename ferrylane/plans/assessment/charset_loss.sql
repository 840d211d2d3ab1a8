SELECT account_id, column_name, length(content) AS char_count, strlen(content) AS utf8_bytes,
    len(regexp_extract_all(content, '[\x{100}-\x{10FFFF}]')) AS lost_chars,
    utf8_bytes > 65535 AS too_long
FROM shop_accounts UNPIVOT (content FOR column_name IN (full_name, email, street, city, bio))
WHERE lost_chars > 0 OR too_long
