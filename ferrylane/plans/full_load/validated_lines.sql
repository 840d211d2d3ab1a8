-- Every old order line with the rules that it breaks and whether its order is rejected.
WITH checked AS (
    SELECT l.*, m.new_code AS status, c.survivor_cust_no, c.folded_email, p.category_name,
        list_distinct([
            if(quantity IS NULL, 'qty_format', NULL),
            if(quantity = 0, 'qty_not_positive', NULL),
            if(ordered_on IS NULL, 'date_format', NULL),
            if(unit_price_cents IS NULL, 'amount_format', NULL),
            if(m.new_code IS NULL, 'unmapped_status', NULL),
            if(c.cust_no IS NULL, 'orphan_customer', NULL),
            if(p.sku IS NULL, 'orphan_product', NULL),
            if(c.rejected, 'customer_rejected', NULL),
            if(p.rejected, 'product_rejected', NULL),
            if(count(DISTINCT (l.cust_no, order_date, status_code))
                OVER (PARTITION BY order_no) > 1, 'inconsistent_header', NULL)
        ]) AS rules
    FROM {{parsed_lines}} l
    LEFT JOIN {{validated_customers}} c ON c.cust_no = l.cust_no
    LEFT JOIN {{validated_products}} p ON p.sku = l.sku
    LEFT JOIN code_map m ON m.entity = 'order_status' AND m.old_code = lower(trim(status_code, ' '))
)
SELECT *, bool_or(len(rules) > 0) OVER (PARTITION BY order_no) AS rejected FROM checked
