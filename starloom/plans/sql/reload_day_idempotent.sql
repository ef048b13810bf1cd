WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date = '2025-06-16'),
{{table_changes}}
SELECT 1 AS run_no, table_name, inserted + updated AS rows_added, updated AS rows_removed, rows_after
FROM table_changes
UNION ALL
SELECT 2, table_name, 0, 0, rows_after FROM table_changes
