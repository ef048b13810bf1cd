WITH faults AS ({{quarantine_faulty_cells}}),
{{typed_lines}},
{{named_tables}},
{{entity_columns}},
owned AS (
    SELECT line_no, column_name, raw_value,
        CASE entity WHEN 'product' THEN product_id WHEN 'sale' THEN sale_id ELSE item_id END AS id
    FROM faults JOIN entity_columns USING (column_name) JOIN sales_feed USING (line_no)
),
known_rows AS (
    (SELECT 'feed' AS found_in, product_id AS id, product_name, category, brand, color, size,
        cost_price, original_price FROM sound
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, line_no DESC) = 1)
    UNION ALL BY NAME
    (SELECT 'feed' AS found_in, sale_id AS id, total_amount, channel, channel_campaigns FROM sound
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date DESC, line_no) = 1)
    UNION ALL BY NAME
    (SELECT 'feed' AS found_in, item_id AS id, quantity, discount_percent FROM sound
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date DESC, line_no) = 1)
    UNION ALL BY NAME
    SELECT 'warehouse' AS found_in, * RENAME (product_id AS id) FROM stored_products
    UNION ALL BY NAME
    SELECT 'warehouse' AS found_in, sale_id AS id, total_amount, channel, channel_campaigns
    FROM stored_sales
    UNION ALL BY NAME
    SELECT 'warehouse' AS found_in, item_id AS id, quantity, discount_percent FROM stored_items
),
known AS (
    FROM (SELECT found_in, id, COLUMNS(* EXCLUDE (found_in, id))::VARCHAR FROM known_rows)
    UNPIVOT (suggested_value FOR column_name IN (COLUMNS(* EXCLUDE (found_in, id))))
    WHERE CASE
        WHEN column_name = 'quantity' THEN TRY_CAST(suggested_value AS INTEGER) >= 1
        WHEN column_name IN ('total_amount', 'cost_price', 'original_price')
            THEN TRY_CAST(suggested_value AS DECIMAL(10, 2)) >= 0
        WHEN column_name = 'discount_percent'
            THEN TRY_CAST(suggested_value AS DECIMAL(5, 4)) BETWEEN 0 AND 1
        ELSE true
    END
)
SELECT line_no, column_name, raw_value, suggested_value, found_in
FROM owned LEFT JOIN known USING (column_name, id)
QUALIFY row_number() OVER (PARTITION BY line_no, column_name ORDER BY found_in) = 1
