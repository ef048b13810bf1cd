WITH {{typed_lines}}
SELECT sale_date, item_id, line_no, sale_id, product_id, quantity, discount_percent
FROM sound WHERE item_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sale_date, item_id)
