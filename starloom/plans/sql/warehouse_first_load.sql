WITH {{typed_lines}},
batch AS (FROM sound),
{{batch_winners}},
loaded_customers AS (FROM new_customers),
loaded_products AS (FROM new_products),
loaded_sales AS (FROM new_sales),
loaded_items AS (
    SELECT item_id, sale_id, product_id, quantity, discount_percent
    FROM day_items i
    WHERE EXISTS (FROM day_sales s WHERE s.sale_id = i.sale_id AND s.sale_date <= i.sale_date)
    QUALIFY sale_date = max(sale_date) OVER (PARTITION BY item_id)
),
{{loaded_star}}
FROM loaded_star
