WITH {{star_rows}},
marked AS (SELECT *, item_id = min(item_id) OVER (PARTITION BY sale_id) AS leads FROM star)
SELECT grouping(country_name, gender, age_range)::INTEGER AS rolled_up,
    country_name, gender, age_range,
    count(DISTINCT customer_id) AS customers, count(DISTINCT sale_id) AS sales, count(*) AS items,
    count(*) FILTER (discount_percent > 0) AS discounted_items, coalesce(sum(net), 0) AS net,
    sum(total_amount) FILTER (leads) AS total_amount
FROM marked GROUP BY CUBE (country_name, gender, age_range) HAVING count(*) > 0
