WITH {{typed_lines}}
SELECT line_no, product_id, sale_date, CASE
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN p.original_price IS NULL THEN 'unpriced_product'
        WHEN s.original_price < p.original_price THEN 'lower'
        ELSE 'higher'
    END AS finding,
    s.original_price AS feed_price, p.original_price AS stored_price,
    feed_price - stored_price AS difference
FROM sound s LEFT JOIN dim_product p USING (product_id)
WHERE product_id IS NOT NULL AND s.original_price IS DISTINCT FROM p.original_price
