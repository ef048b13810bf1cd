WITH {{typed_lines}}
SELECT * EXCLUDE (received_at, faulty),
    CASE WHEN sale_date IS NULL THEN 'undated' WHEN faulty THEN 'faulty' ELSE 'sound' END AS status
FROM typed
