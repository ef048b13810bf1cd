WITH {{typed_lines}},
batch AS (FROM sound),
{{loaded_tables}}
SELECT l.* RENAME (country AS country_name),
    CASE WHEN s.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'kept'
        WHEN n IS DISTINCT FROM s THEN 'update' ELSE 'unchanged' END AS action
FROM loaded_customers l
LEFT JOIN stored_customers s ON s.customer_id = l.customer_id
LEFT JOIN new_customers n ON n.customer_id = l.customer_id
