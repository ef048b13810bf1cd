WITH {{channel_sales}},
moves AS (
    SELECT customer_id, lag(channel_name) OVER w AS from_channel, channel_name AS to_channel,
        (sale_date - lag(sale_date) OVER w)::INTEGER AS gap
    FROM channel_sales WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, sale_id)
),
paths AS (
    SELECT from_channel, to_channel, count(*) AS steps, count(DISTINCT customer_id) AS customers,
        avg(gap) AS mean_gap, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
    FROM moves WHERE from_channel IS NOT NULL GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_channel) AS share FROM paths
