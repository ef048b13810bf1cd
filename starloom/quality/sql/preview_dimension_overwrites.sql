WITH {{feed_cells}},
{{named_tables}},
old_values AS (
    FROM (SELECT 'customer' AS entity, customer_id AS id, COLUMNS(* EXCLUDE (customer_id))::VARCHAR
        FROM stored_customers)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (entity, id))))
    UNION ALL
    FROM (SELECT 'product' AS entity, product_id AS id, COLUMNS(* EXCLUDE (product_id))::VARCHAR
        FROM stored_products)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (entity, id))))
),
winners AS (
    FROM (
        SELECT line_no, sale_date,
            unnest(['customer', 'product']) AS entity, unnest([customer_id, product_id]) AS id
        FROM sound
    ) QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY sale_date DESC, line_no DESC) = 1
),
compared AS (FROM winners JOIN old_values USING (entity, id) JOIN cells USING (line_no, column_name)),
{{entity_columns}}
SELECT entity, column_name,
    count(id) FILTER (old_value IS NOT DISTINCT FROM cell_value) AS unchanged,
    count(cell_value) FILTER (old_value IS NULL) AS filled,
    count(old_value) FILTER (cell_value IS NULL) AS erased,
    count(id) FILTER (old_value <> cell_value) AS changed
FROM entity_columns LEFT JOIN compared USING (entity, column_name)
WHERE entity IN ('customer', 'product')
GROUP BY ALL
