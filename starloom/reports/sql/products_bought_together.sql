WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT sale_id, product_id FROM fact_sale_item WHERE quantity > 0)
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
        a.support AS baskets_a, b.support AS baskets_b
    FROM entries a JOIN entries b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, baskets / baskets_a AS confidence_ab, baskets / baskets_b AS confidence_ba,
    baskets * (SELECT count(DISTINCT sale_id) FROM entries) / (baskets_a * baskets_b) AS lift
FROM pairs
