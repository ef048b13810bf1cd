WITH {{typed_lines}},
counted AS (FROM sound WHERE received_at < '2025-07-08'),
days AS (
    SELECT sale_date,
        count(*) FILTER (received_at >= '2025-07-01' AND received_at::DATE - sale_date >= 2)
            AS late_lines,
        count(*) AS lines
    FROM counted GROUP BY ALL HAVING late_lines > 0
),
batch AS (FROM counted SEMI JOIN days USING (sale_date)),
{{loaded_tables}}
SELECT sale_date, late_lines, lines,
    coalesce(b.sales, 0) AS sales_before, coalesce(a.sales, 0) AS sales_after,
    coalesce(b.total, 0) AS total_before, coalesce(a.total, 0) AS total_after
FROM days
LEFT JOIN (
    SELECT sale_date, count(*) AS sales, sum(total_amount) AS total FROM fact_sale GROUP BY ALL
) b USING (sale_date)
LEFT JOIN (
    SELECT sale_date, count(*) AS sales, sum(total_amount) AS total FROM loaded_sales GROUP BY ALL
) a USING (sale_date)
