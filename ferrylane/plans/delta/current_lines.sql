-- The old order lines with the delta applied.
WITH changed AS {{changed_lines}}
FROM legacy_order_lines
SEMI JOIN later_order_lines USING (order_no, line_no)
ANTI JOIN changed USING (order_no, line_no)
UNION ALL FROM changed
