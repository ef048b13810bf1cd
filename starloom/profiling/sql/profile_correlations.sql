WITH {{feed_cells}},
amounts AS (
    SELECT line_no, column_name, try_cast(cell_value AS DOUBLE) AS x
    FROM cells SEMI JOIN sound USING (line_no)
    WHERE column_name IN ('total_amount', 'quantity', 'discount_percent', 'cost_price', 'original_price')
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM amounts WINDOW w AS (PARTITION BY column_name ORDER BY x)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
    nullif(corr(a.x, b.x), 'NaN') AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
FROM ranked a JOIN ranked b ON a.line_no = b.line_no AND a.column_name < b.column_name
GROUP BY ALL
