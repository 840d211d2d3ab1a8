-- The later customers that are newer than the watermark.
FROM later_customers WHERE updated_at > ALL (SELECT updated_at FROM legacy_customers)
