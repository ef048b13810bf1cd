WITH {{typed_lines}},
days AS (
    SELECT product_id, sale_date, cost_price, original_price FROM sound WHERE product_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id, sale_date)
),
starts AS (
    SELECT *, row_number() OVER w AS day_no, count(*) OVER (PARTITION BY product_id) AS all_days
    FROM days WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)
    QUALIFY lag((cost_price, original_price)) OVER w IS DISTINCT FROM (cost_price, original_price)
)
SELECT product_id, (row_number() OVER v)::INTEGER AS version_no, cost_price, original_price,
    sale_date AS valid_from, lead(sale_date) OVER v AS valid_to,
    coalesce(lead(day_no) OVER v, all_days + 1) - day_no AS days_seen
FROM starts WINDOW v AS (PARTITION BY product_id ORDER BY sale_date)
