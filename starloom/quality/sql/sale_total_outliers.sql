WITH {{channel_sales}},
quartiles AS (
    SELECT channel_name,
        list(total_amount ORDER BY total_amount)[(count(*) + 3) // 4] AS q1,
        list(total_amount ORDER BY total_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM channel_sales GROUP BY ALL
)
SELECT sale_id, channel_name, total_amount, q1, q3, CASE
    WHEN total_amount - q3 > 3 * (q3 - q1) THEN 'high'
    WHEN q1 - total_amount > 3 * (q3 - q1) THEN 'low'
END AS side
FROM channel_sales JOIN quartiles USING (channel_name) WHERE side IS NOT NULL
