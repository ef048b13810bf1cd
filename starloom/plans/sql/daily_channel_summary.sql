SELECT sale_date, channel_name, count(*) AS items, count(DISTINCT sale_id) AS sales,
    count(DISTINCT customer_id) AS customers, coalesce(sum(net), 0) AS net
FROM loaded_star GROUP BY ALL
