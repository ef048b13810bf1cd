WITH {{channel_sales}},
calendar AS (
    SELECT channel_name,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM channel_sales GROUP BY channel_name
),
days AS (
    SELECT channel_name, sale_date, count(sale_id) AS sales,
        coalesce(sum(total_amount), 0) AS total_amount
    FROM calendar LEFT JOIN channel_sales USING (channel_name, sale_date) GROUP BY ALL
),
sums AS (
    SELECT *, sum(total_amount) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS total_7d,
        sum(total_amount) OVER (w RANGE INTERVAL 27 DAYS PRECEDING) AS total_28d,
        sum(total_amount) OVER (
            PARTITION BY channel_name, date_trunc('month', sale_date) ORDER BY sale_date
        ) AS month_to_date
    FROM days WINDOW w AS (PARTITION BY channel_name ORDER BY sale_date)
)
SELECT *, total_7d / nullif(lag(total_7d, 7) OVER (PARTITION BY channel_name ORDER BY sale_date), 0)
    AS week_ratio
FROM sums
