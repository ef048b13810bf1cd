WITH {{typed_lines}},
batch AS (FROM sound),
{{loaded_tables}}
SELECT l.* RENAME (channel AS channel_name, channel_campaigns AS campaign_name),
    CASE WHEN s.sale_date <> l.sale_date THEN s.sale_date END AS moved_from,
    CASE WHEN s.sale_id IS NULL THEN 'insert' WHEN n.sale_id IS NULL THEN 'kept'
        WHEN n IS DISTINCT FROM s THEN 'update' ELSE 'unchanged' END AS action
FROM loaded_sales l
LEFT JOIN stored_sales s ON s.sale_id = l.sale_id
LEFT JOIN new_sales n ON n.sale_id = l.sale_id
