WITH {{typed_lines}},
batch AS (FROM typed WHERE sale_date IS NOT NULL),
{{batch_winners}},
sales AS (
    SELECT sale_id, sale_date, min(line_no) AS sale_line_no, count(customer_id) > 0 AS repairable
    FROM batch GROUP BY ALL
)
SELECT sale_date, item_id, sale_id, product_id, line_no, sale_line_no, repairable
FROM day_items JOIN sales USING (sale_id, sale_date)
ANTI JOIN day_sales USING (sale_id, sale_date) ANTI JOIN fact_sale USING (sale_id)
