WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer WHERE signup_date IS NOT NULL
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS month_no, cohort_size,
        count(DISTINCT customer_id) AS buyers, sum(total_amount) AS total_amount
    FROM members JOIN fact_sale USING (customer_id) WHERE sale_date >= cohort_month GROUP BY ALL
)
SELECT cohort_month, month_no, cohort_size, buyers, buyers / cohort_size AS retention, total_amount,
    sum(total_amount) OVER (PARTITION BY cohort_month ORDER BY month_no) AS cumulative_amount
FROM months
