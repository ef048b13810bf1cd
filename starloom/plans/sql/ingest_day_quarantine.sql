WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date = '2025-06-17'),
{{table_changes}}
SELECT table_name, inserted, updated, rows_after FROM table_changes
UNION ALL
SELECT 'quarantine', count(*), 0, count(*) FROM typed WHERE sale_date = '2025-06-17' AND faulty
