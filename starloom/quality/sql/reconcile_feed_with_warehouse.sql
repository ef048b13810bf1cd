WITH {{typed_lines}},
batch AS (FROM sound),
{{batch_winners}},
findings (sale_date, finding, fed, kept) AS (
    SELECT f.sale_date, CASE
        WHEN s.sale_id IS NULL THEN 'not_stored'
        WHEN s.sale_date <> f.sale_date THEN 'stored_elsewhere'
        WHEN s.total_amount = f.total_amount AND s.customer_id = f.customer_id THEN 'matching'
        ELSE 'differing'
    END, f.total_amount, 0
    FROM day_sales f LEFT JOIN fact_sale s USING (sale_id)
    UNION ALL
    SELECT sale_date, if(f.sale_id IS NULL, 'stored_only', NULL), 0, s.total_amount
    FROM fact_sale s LEFT JOIN day_sales f USING (sale_id, sale_date)
)
SELECT sale_date,
    count(*) FILTER (finding = 'not_stored') AS not_stored,
    count(*) FILTER (finding = 'stored_elsewhere') AS stored_elsewhere,
    count(*) FILTER (finding = 'differing') AS differing,
    count(*) FILTER (finding = 'matching') AS matching,
    count(*) FILTER (finding = 'stored_only') AS stored_only,
    sum(fed) AS feed_total, sum(kept) AS stored_total
FROM findings GROUP BY ALL
