WITH {{typed_lines}},
digits AS (
    SELECT line_no, regexp_extract(regexp_replace(regexp_replace(COLUMNS(['sale_date', 'signup_date']),
        '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3\2\1'),
        '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', '\1\2\3'), '^[0-9]{8}$') AS "\0"
    FROM trimmed
),
further AS (
    SELECT line_no,
        if(sale_date >= '0001', try_strptime(sale_date, '%Y%m%d')::DATE, NULL) AS other_sale_date,
        if(signup_date >= '0001', try_strptime(signup_date, '%Y%m%d')::DATE, NULL) AS other_signup
    FROM digits
),
redated AS (
    SELECT * REPLACE (coalesce(sale_date, other_sale_date) AS sale_date),
        typed.sale_date IS NULL AND other_sale_date IS NOT NULL AS recovered,
        signup_date IS NULL AND other_signup IS NOT NULL AS recovered_signup
    FROM typed JOIN further USING (line_no)
),
batch AS (FROM redated WHERE sale_date IS NOT NULL AND NOT faulty),
{{loaded_tables}},
days AS (
    SELECT sale_date, count(*) AS lines, count(*) FILTER (recovered) AS recovered_lines,
        count(*) FILTER (recovered_signup) AS recovered_signups
    FROM redated GROUP BY ALL
)
SELECT days.*, count(sale_id) AS sales, coalesce(sum(total_amount), 0) AS total_amount
FROM days LEFT JOIN loaded_sales USING (sale_date)
GROUP BY ALL
