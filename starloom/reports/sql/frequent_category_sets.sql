WITH RECURSIVE entries AS (
    SELECT DISTINCT sale_id, category_id
    FROM fact_sale_item JOIN dim_product USING (product_id) WHERE quantity > 0
),
everything AS (SELECT count(DISTINCT sale_id) AS n FROM entries),
grown (sale_id, categories) AS (
    SELECT DISTINCT sale_id, []::BIGINT[] FROM entries
    UNION ALL
    SELECT sale_id, list_append(categories, category_id)
    FROM grown JOIN entries USING (sale_id)
    WHERE categories = [] OR category_id > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category_id)
        >= (SELECT greatest(5, n * 0.002) FROM everything)
),
frequent AS (SELECT categories, count(*) AS baskets FROM grown WHERE categories <> [] GROUP BY ALL)
SELECT array_to_string(categories, ',') AS category_ids, len(categories)::INTEGER AS set_size,
    baskets, baskets / (SELECT n FROM everything) AS support,
    NOT EXISTS (
        FROM frequent larger
        WHERE larger.categories <> f.categories AND list_has_all(larger.categories, f.categories)
    ) AS is_maximal
FROM frequent f
