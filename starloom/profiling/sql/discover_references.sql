WITH {{stored_ids}},
children AS (
    SELECT table_name || '.' || column_name AS child, list_distinct(list(id)) AS ids
    FROM (
        SELECT table_name, column_name, id FROM stored_references
        UNION ALL
        SELECT 'sales_feed', column_name, id FROM sales_feed
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (item_id, sale_id, customer_id, product_id))
    ) GROUP BY ALL
),
parents AS (
    SELECT table_name || '.' || column_name AS parent, list(id) AS ids FROM stored_keys GROUP BY ALL
)
SELECT child, parent, len(c.ids) AS child_values, len(list_intersect(c.ids, p.ids)) AS contained,
    contained / nullif(child_values, 0) AS containment, contained / len(p.ids) AS coverage
FROM children c, parents p
