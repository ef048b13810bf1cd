WITH {{feed_cells}},
dates AS (
    SELECT column_name, trim(present, E' \t\r\n') AS written, try_cast(cell_value AS DATE) AS day
    FROM cells WHERE column_name IN ('sale_date', 'signup_date')
)
SELECT column_name,
    regexp_replace(regexp_replace(written, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS lines, count(day) AS readable, min(day) AS first_date, max(day) AS last_date,
    min(written) FILTER (day IS NULL) AS unreadable_example
FROM dates GROUP BY ALL
