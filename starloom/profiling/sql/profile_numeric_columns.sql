WITH {{feed_cells}},
amounts AS (
    SELECT column_name, try_cast(cell_value AS DECIMAL(14, 4)) AS x FROM cells
    WHERE column_name IN ('total_amount', 'quantity', 'discount_percent', 'cost_price', 'original_price')
)
SELECT column_name, count(x) AS n, count(*) FILTER (x = 0) AS zeros, min(x) AS min_value,
    list(x ORDER BY x NULLS LAST)[(n + 3) // 4] AS p25,
    list(x ORDER BY x NULLS LAST)[(n + 1) // 2] AS p50,
    list(x ORDER BY x NULLS LAST)[(3 * n + 3) // 4] AS p75,
    max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev
FROM amounts GROUP BY column_name
