WITH active AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS sales,
        sum(total_amount) AS total_amount
    FROM fact_sale GROUP BY ALL
),
expected AS (
    SELECT customer_id, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, true AS was_active
    FROM active WHERE sale_month < (SELECT max(sale_month) FROM active)
),
firsts AS (SELECT customer_id, min(sale_month) AS first_month FROM active GROUP BY ALL)
SELECT sale_month, CASE
        WHEN sales IS NULL THEN 'lapsed' WHEN was_active THEN 'retained'
        WHEN sale_month = first_month THEN 'new' ELSE 'returned'
    END AS status,
    count(*) AS customers, coalesce(sum(sales), 0)::BIGINT AS sales,
    coalesce(sum(total_amount), 0) AS total_amount
FROM active FULL JOIN expected USING (customer_id, sale_month) JOIN firsts USING (customer_id)
GROUP BY ALL
