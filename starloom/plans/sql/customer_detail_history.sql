WITH {{typed_lines}},
days AS (
    SELECT customer_id, sale_date,
        struct_pack(first_name, last_name, email, gender, age_range, signup_date, country) AS details
    FROM sound WHERE customer_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, sale_date)
),
starts AS (
    SELECT *, row_number() OVER w AS day_no, count(*) OVER (PARTITION BY customer_id) AS all_days
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
    QUALIFY lag(details) OVER w IS DISTINCT FROM details
)
SELECT customer_id, (row_number() OVER v)::INTEGER AS version_no, details.*,
    sale_date AS valid_from, lead(sale_date) OVER v AS valid_to,
    coalesce(lead(day_no) OVER v, all_days + 1) - day_no AS days_seen
FROM starts WINDOW v AS (PARTITION BY customer_id ORDER BY sale_date)
