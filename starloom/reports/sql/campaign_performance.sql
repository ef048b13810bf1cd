WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id) = 1 AS won
    FROM fact_sale
),
totals AS (
    SELECT channel_id, campaign_id, campaign_name, channel_name, count(sale_id) AS sales,
        count(DISTINCT customer_id) AS customers, count(*) FILTER (won) AS won_customers,
        min(sale_date) AS first_date, max(sale_date) AS last_date,
        coalesce(sum(total_amount), 0) AS total_amount
    FROM dim_campaign LEFT JOIN dim_channel USING (channel_id) LEFT JOIN marked USING (campaign_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (channel_id), total_amount / nullif(sales, 0) AS average_sale,
    total_amount / nullif(sum(total_amount) OVER (PARTITION BY channel_id), 0) AS channel_share
FROM totals
