WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date = '2025-06-16'),
{{table_changes}}
SELECT 'stopped' AS stage, table_name, rows_before AS row_count, 0 AS changed_rows FROM table_changes
UNION ALL
SELECT 'resumed', table_name, rows_after, inserted + updated FROM table_changes
