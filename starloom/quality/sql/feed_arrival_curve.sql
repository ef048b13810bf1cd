WITH {{typed_lines}},
delays AS (SELECT channel, (received_at::DATE - sale_date)::INTEGER AS delay_days FROM sound)
SELECT DISTINCT channel, delay_days, count(*) OVER (PARTITION BY channel, delay_days) AS lines,
    cume_dist() OVER (PARTITION BY channel ORDER BY delay_days) AS arrived_share
FROM delays
