-- The later order lines that are newer than the watermark.
FROM later_order_lines
WHERE updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM legacy_order_lines)
