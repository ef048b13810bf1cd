WITH {{typed_lines}},
batch AS (FROM sound),
{{loaded_tables}}
SELECT customer_id, l.email, count(*) OVER (PARTITION BY l.email) AS holders,
    l.email IS DISTINCT FROM s.email AS is_new_holder
FROM loaded_customers l LEFT JOIN dim_customer s USING (customer_id)
WHERE l.email IS NOT NULL
QUALIFY holders > 1
