WITH {{typed_lines}},
sales AS (
    SELECT sale_id::HUGEINT AS sale_id, min(sale_date) AS sale_date
    FROM (SELECT sale_id, sale_date FROM typed UNION ALL SELECT sale_id, sale_date FROM fact_sale)
    WHERE sale_id IS NOT NULL GROUP BY ALL
),
gaps AS MATERIALIZED (
    SELECT *, lead(sale_id) OVER w AS next_id, lead(sale_date) OVER w AS next_date
    FROM sales WINDOW w AS (ORDER BY sale_id) QUALIFY next_id - sale_id > 1
)
SELECT (sale_id + 1)::BIGINT AS first_missing_id, (next_id - 1)::BIGINT AS last_missing_id,
    sale_date AS date_before, next_date AS date_after
FROM gaps
