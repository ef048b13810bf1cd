WITH {{typed_lines}},
batch AS (FROM sound),
{{batch_winners}},
winners AS (
    SELECT item_id, sale_id, product_id, quantity, discount_percent
    FROM day_items QUALIFY sale_date = max(sale_date) OVER (PARTITION BY item_id)
)
SELECT n.*, CASE WHEN s.item_id IS NULL THEN 'insert' WHEN n IS DISTINCT FROM s THEN 'update'
    ELSE 'unchanged' END AS action
FROM winners n LEFT JOIN fact_sale_item s ON s.item_id = n.item_id
UNION ALL
SELECT *, 'kept' FROM fact_sale_item ANTI JOIN winners USING (item_id)
