WITH buyers AS (
    SELECT customer_id,
        ((SELECT max(sale_date) FROM fact_sale) - max(sale_date))::INTEGER AS recency_days,
        count(*) AS sales, sum(total_amount) AS spend
    FROM fact_sale GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
