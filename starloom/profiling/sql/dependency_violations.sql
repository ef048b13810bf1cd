WITH {{feed_cells}},
{{entity_columns}},
counts AS (
    SELECT determinant, column_name AS dependent, entity_id, cell_value, count(*) AS n
    FROM (FROM sound UNPIVOT (entity_id FOR determinant IN (customer_id, product_id, sale_id, item_id)))
    JOIN entity_columns ON determinant = entity || '_id'
    JOIN cells USING (line_no, column_name)
    GROUP BY ALL
)
SELECT determinant, dependent, entity_id, count(*) AS distinct_values, sum(n)::BIGINT AS lines,
    max(n) AS majority_lines
FROM counts GROUP BY ALL HAVING count(*) > 1
