WITH {{feed_cells}},
batch AS (FROM sound WHERE list_count([item_id, sale_id, customer_id, product_id]) = 4),
{{batch_winners}},
kept_items AS (
    SELECT item_id, sale_id, product_id, quantity, discount_percent
    FROM day_items QUALIFY sale_date = max(sale_date) OVER (PARTITION BY item_id)
),
rebuilt AS (
    FROM (
        SELECT item_id, COLUMNS(* EXCLUDE (item_id))::VARCHAR
        FROM (
            FROM kept_items JOIN new_sales USING (sale_id)
            JOIN new_customers USING (customer_id) JOIN new_products USING (product_id)
        )
    ) UNPIVOT INCLUDE NULLS (rebuilt_value FOR column_name IN (COLUMNS(* EXCLUDE (item_id))))
)
SELECT column_name, count(*) AS lines,
    count(*) FILTER (cell_value IS DISTINCT FROM rebuilt_value) AS differing_lines,
    count(DISTINCT item_id) FILTER (cell_value IS DISTINCT FROM rebuilt_value) AS differing_items
FROM batch JOIN cells USING (line_no) JOIN rebuilt USING (item_id, column_name)
GROUP BY ALL
