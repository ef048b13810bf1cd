WITH {{star_rows}},
marked AS (SELECT *, item_id = min(item_id) OVER (PARTITION BY sale_id) AS leads FROM star)
SELECT CASE grouping(sale_date, channel_name) WHEN 0 THEN 'channel' WHEN 1 THEN 'day' ELSE 'all' END
        AS level,
    sale_date, channel_name, count(*) AS items, sum(quantity)::BIGINT AS units,
    count(DISTINCT sale_id) AS sales, count(DISTINCT customer_id) AS customers,
    coalesce(sum(gross), 0) AS gross, coalesce(sum(net), 0) AS net,
    sum(total_amount) FILTER (leads) AS total_amount
FROM marked GROUP BY ROLLUP (sale_date, channel_name) HAVING count(*) > 0
