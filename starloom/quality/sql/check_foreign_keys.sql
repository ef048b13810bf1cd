WITH {{typed_lines}},
{{stored_ids}},
fed AS (FROM sound UNPIVOT (id FOR column_name IN (sale_id, customer_id, product_id)))
SELECT table_name, column_name, row_id, id AS missing_id,
    EXISTS (FROM fed WHERE fed.column_name = r.column_name AND fed.id = r.id) AS in_feed
FROM stored_references r ANTI JOIN stored_keys USING (column_name, id)
WHERE id IS NOT NULL
