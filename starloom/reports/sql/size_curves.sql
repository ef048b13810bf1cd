WITH {{star_rows}},
sold AS (FROM star WHERE quantity > 0),
grid AS (
    SELECT country_name, category_name, size_label, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT DISTINCT country_name, category_name FROM sold)
    JOIN (SELECT DISTINCT category_name, size_label FROM sold) USING (category_name)
    LEFT JOIN sold USING (country_name, category_name, size_label)
    GROUP BY ALL
)
SELECT *, units / sum(units) OVER (PARTITION BY country_name, category_name) AS share,
    sum(units) OVER (PARTITION BY category_name, size_label)
        / sum(units) OVER (PARTITION BY category_name) AS overall_share,
    share / overall_share AS size_index
FROM grid
