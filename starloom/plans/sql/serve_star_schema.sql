WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date = '2025-06-16'),
{{loaded_tables}},
{{star_rows}},
seen AS (
    SELECT 'before' AS stage, country_name, category_name, sale_id, customer_id, net FROM star
    UNION ALL
    SELECT 'after', country_name, category_name, sale_id, customer_id, net FROM loaded_star
)
SELECT stage, country_name, category_name, count(*) AS items, count(DISTINCT sale_id) AS sales,
    count(DISTINCT customer_id) AS customers, coalesce(sum(net), 0)::DECIMAL(38, 6) AS net
FROM seen GROUP BY ALL
