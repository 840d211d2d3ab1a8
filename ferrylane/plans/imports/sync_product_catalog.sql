SELECT d.*, true AS active,
    CASE WHEN s.sku IS NULL THEN 'insert' WHEN d IS DISTINCT FROM s THEN 'update' ELSE 'same' END
        AS action
FROM later_products d LEFT JOIN legacy_products s ON s.sku = d.sku
UNION ALL SELECT *, false, 'deactivate' FROM legacy_products ANTI JOIN later_products USING (sku)
