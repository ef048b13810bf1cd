WITH {{feed_cells}},
counts AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.cell_value AS given,
        b.cell_value, count(a.cell_value) AS n
    FROM cells a JOIN cells b USING (line_no) SEMI JOIN sound USING (line_no)
    WHERE a.column_name <> b.column_name AND a.column_name IN ('item_id', 'sale_id', 'customer_id',
        'product_id', 'email', 'product_name', 'brand', 'channel_campaigns')
    GROUP BY ALL
),
per_value AS (
    SELECT determinant, dependent, given, sum(n) AS total, max(n) AS majority FROM counts GROUP BY ALL
)
SELECT determinant, dependent, sum(total)::BIGINT AS lines,
    sum(total - majority)::BIGINT AS exceptions,
    CASE WHEN exceptions = 0 THEN 'exact' WHEN exceptions * 20 <= lines THEN 'near' ELSE 'none' END
        AS verdict
FROM per_value GROUP BY determinant, dependent
