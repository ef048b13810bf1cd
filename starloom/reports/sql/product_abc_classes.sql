WITH products AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent)), 0) AS net
    FROM dim_product LEFT JOIN fact_sale_item USING (product_id) GROUP BY ALL
),
ordered AS (
    SELECT product_id, row_number() OVER w AS place, sum(net) OVER w AS through,
        sum(net) OVER () AS total
    FROM products WHERE net > 0 WINDOW w AS (ORDER BY net DESC, product_id)
)
SELECT product_id, units, net, place, through / total AS cumulative_share, CASE
    WHEN place IS NULL THEN 'D'
    WHEN (through - net) * 5 < total * 4 THEN 'A'
    WHEN (through - net) * 20 < total * 19 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM products LEFT JOIN ordered USING (product_id)
