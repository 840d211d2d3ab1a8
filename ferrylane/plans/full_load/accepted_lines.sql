-- The typed lines of accepted orders, each with its header, customer and category.
SELECT order_no, line_no, survivor_cust_no AS legacy_cust_no, ordered_on AS order_date, status,
    sku, quantity AS qty, unit_price_cents, folded_email AS email, category_name
FROM {{validated_lines}}
WHERE NOT rejected
