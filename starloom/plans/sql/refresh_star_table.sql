WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date = '2025-06-16'),
{{loaded_tables}},
star_before AS (
    FROM stored_items JOIN stored_sales USING (sale_id)
    JOIN stored_customers USING (customer_id) JOIN stored_products USING (product_id)
    WHERE country || category || brand || color || size || channel IS NOT NULL
),
star_after AS (
    FROM loaded_items JOIN loaded_sales USING (sale_id)
    JOIN loaded_customers USING (customer_id) JOIN loaded_products USING (product_id)
    WHERE country || category || brand || color || size || channel IS NOT NULL
)
SELECT coalesce(b.item_id, a.item_id) AS item_id,
    CASE WHEN b.item_id IS NULL THEN 'insert' WHEN a.item_id IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    b.sale_date AS sale_date_before, a.sale_date AS sale_date_after,
    (b.quantity::DECIMAL(19, 0) * b.original_price * (1 - b.discount_percent))::DECIMAL(28, 6)
        AS net_before,
    (a.quantity::DECIMAL(19, 0) * a.original_price * (1 - a.discount_percent))::DECIMAL(28, 6)
        AS net_after
FROM star_before b FULL JOIN star_after a ON a.item_id = b.item_id
WHERE a IS DISTINCT FROM b
