WITH {{typed_lines}},
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18]))
        AS period_start
    FROM typed
)
SELECT period_start, count(*) AS lines, count(*) - count(sale_date) AS undated_lines,
    count(*) FILTER (faulty) AS faulty_lines,
    count(*) FILTER (received_at::DATE - sale_date >= 2) AS late_lines,
    count(*) FILTER (faulty OR sale_date IS NULL) > 0.03 * count(*) AS alert
FROM placed GROUP BY ALL
