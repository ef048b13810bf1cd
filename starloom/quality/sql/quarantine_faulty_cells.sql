WITH {{feed_cells}},
well_formed AS (FROM numbers UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))),
judged AS (
    SELECT line_no, column_name, raw_value, CASE
        WHEN column_name IN ('product_name', 'category', 'brand', 'color', 'size', 'channel',
            'channel_campaigns') THEN if(cell_value IS NULL, 'missing', NULL)
        WHEN column_name NOT IN ('total_amount', 'quantity', 'discount_percent', 'cost_price',
            'original_price') THEN NULL
        WHEN cell_value IS NOT NULL THEN
            if(cell_value::DOUBLE < if(column_name = 'quantity', 1, 0), 'out_of_range', NULL)
        WHEN present IS NULL THEN 'missing'
        WHEN number IS NULL THEN 'unreadable'
        ELSE 'overflow'
    END AS reason
    FROM cells LEFT JOIN well_formed USING (line_no, column_name)
)
SELECT line_no, column_name, sale_date, raw_value, reason
FROM judged JOIN typed USING (line_no) WHERE reason IS NOT NULL
