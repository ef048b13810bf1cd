WITH {{feed_cells}},
well_formed AS (FROM numbers UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))),
amounts AS (
    SELECT *, try_cast(cell_value AS DECIMAL(12, 2)) AS amount
    FROM cells LEFT JOIN well_formed USING (line_no, column_name)
    WHERE column_name IN ('total_amount', 'cost_price', 'original_price', 'quantity')
)
SELECT column_name, CASE
        WHEN present IS NULL THEN 'missing'
        WHEN number IS NULL THEN 'unreadable'
        WHEN amount IS NULL THEN 'overflow'
        WHEN number::DECIMAL(38, 24) <> amount THEN 'altered'
        ELSE 'exact'
    END AS handling,
    count(*) AS lines, count(*) FILTER (amount < 0) AS negative,
    min(amount) AS min_value, max(amount) AS max_value, sum(amount) AS sum_value
FROM amounts GROUP BY ALL
