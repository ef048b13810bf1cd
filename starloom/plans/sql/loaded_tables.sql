{{named_tables}},
{{batch_winners}},
new_items AS (
    SELECT item_id, sale_id, product_id, quantity, discount_percent
    FROM day_items i
    WHERE sale_id IN (SELECT sale_id FROM fact_sale)
        OR EXISTS (FROM day_sales s WHERE s.sale_id = i.sale_id AND s.sale_date <= i.sale_date)
    QUALIFY sale_date = max(sale_date) OVER (PARTITION BY item_id)
),
-- loaded_*: the tables, and their star, once the lines in batch are loaded.
loaded_customers AS (
    FROM new_customers UNION ALL FROM stored_customers ANTI JOIN new_customers USING (customer_id)
),
loaded_products AS (
    FROM new_products UNION ALL FROM stored_products ANTI JOIN new_products USING (product_id)
),
loaded_sales AS (FROM new_sales UNION ALL FROM stored_sales ANTI JOIN new_sales USING (sale_id)),
loaded_items AS (FROM new_items UNION ALL FROM stored_items ANTI JOIN new_items USING (item_id)),
{{loaded_star}}
