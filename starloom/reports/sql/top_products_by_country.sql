WITH {{star_rows}},
monthly AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, country_name, product_id, product_name,
        sum(quantity)::BIGINT AS units, count(DISTINCT sale_id) AS sales, coalesce(sum(net), 0) AS net
    FROM star GROUP BY ALL
)
SELECT sale_month, country_name,
    (row_number() OVER (PARTITION BY sale_month, country_name ORDER BY net DESC, product_id))::INTEGER
        AS place,
    product_id, product_name, units, sales, net
FROM monthly QUALIFY place <= 10
