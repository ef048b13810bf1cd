WITH {{star_rows}}
SELECT CASE grouping(category_name, brand_name) WHEN 0 THEN 'brand' WHEN 1 THEN 'category'
        ELSE 'all' END AS level,
    category_name, brand_name, count(*) AS items, sum(quantity)::BIGINT AS units,
    count(DISTINCT product_id) AS products, coalesce(sum(net), 0) AS net,
    coalesce(sum(gross - net), 0) AS discount, coalesce(sum(net - cost), 0) AS margin,
    margin / nullif(sum(net) FILTER (cost IS NOT NULL), 0) AS margin_rate
FROM star GROUP BY ROLLUP (category_name, brand_name) HAVING count(*) > 0
