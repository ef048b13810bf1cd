WITH {{typed_lines}},
batch AS (FROM sound WHERE product_id IS NOT NULL),
{{batch_winners}},
sold AS (
    SELECT *, quantity::DECIMAL(19, 0) * (1 - discount_percent) AS paid
    FROM batch WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date DESC, line_no) = 1
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, p.category, count(*) AS items,
    count(*) FILTER (s.original_price <> p.original_price) AS repriced_items,
    sum(paid * s.original_price) AS net_as_sold, sum(paid * p.original_price) AS net_restated,
    net_restated - net_as_sold AS restatement
FROM sold s JOIN new_products p USING (product_id) GROUP BY sale_month, p.category
