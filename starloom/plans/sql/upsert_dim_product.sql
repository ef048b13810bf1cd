WITH {{typed_lines}},
batch AS (FROM sound),
{{loaded_tables}}
SELECT l.* RENAME (
        category AS category_name, brand AS brand_name, color AS color_name, size AS size_label),
    CASE WHEN s.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'kept'
        WHEN n IS DISTINCT FROM s THEN 'update' ELSE 'unchanged' END AS action
FROM loaded_products l
LEFT JOIN stored_products s ON s.product_id = l.product_id
LEFT JOIN new_products n ON n.product_id = l.product_id
