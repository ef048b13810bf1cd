WITH {{typed_lines}},
batch AS (FROM typed WHERE sale_date IS NOT NULL),
{{batch_winners}},
orphans AS (
    FROM day_items ANTI JOIN day_sales USING (sale_id, sale_date) ANTI JOIN fact_sale USING (sale_id)
),
day_customers AS (
    SELECT sale_date, customer_id, email FROM batch WHERE customer_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, sale_date)
),
holders AS (
    FROM day_customers
    UNION
    FROM (SELECT d.sale_date, s.customer_id, email FROM day_customers d JOIN dim_customer s USING (email))
    ANTI JOIN day_customers USING (sale_date, customer_id)
),
clashes AS (
    FROM day_customers
    SEMI JOIN (SELECT sale_date, email FROM holders GROUP BY ALL HAVING count(*) > 1)
        USING (sale_date, email)
),
days AS (
    SELECT sale_date, count(*) AS lines, count(*) FILTER (faulty) AS faulty_lines,
        (SELECT count(*) FROM orphans o WHERE o.sale_date = b.sale_date) AS orphan_items,
        (SELECT count(*) FROM clashes c WHERE c.sale_date = b.sale_date) AS email_clashes
    FROM batch b GROUP BY sale_date
)
SELECT *, if(faulty_lines + orphan_items + email_clashes = 0, 'OK', 'FAILED') AS verdict FROM days
