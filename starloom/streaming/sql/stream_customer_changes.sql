WITH {{typed_lines}},
{{named_tables}},
steps AS (
    SELECT line_no, customer_id,
        if(row_number() OVER w = 1 AND c.customer_id IS NULL, 'insert', 'update') AS change,
        lag(s.email, 1, c.email) OVER w AS old_email, s.email AS new_email,
        lag(s.country, 1, c.country) OVER w AS old_country, s.country AS new_country
    FROM sound s LEFT JOIN stored_customers c USING (customer_id) WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY line_no)
)
FROM steps
WHERE change = 'insert' OR (old_email, old_country) IS DISTINCT FROM (new_email, new_country)
