WITH {{typed_lines}}
SELECT f.discount_percent AS raw_value, count(*) AS lines, v.discount_percent AS fraction, CASE
    WHEN coalesce(t.discount_percent, '') IN ('', '%') THEN 'default'
    WHEN n.discount_percent IS NULL THEN 'unreadable'
    WHEN n.discount_percent::DOUBLE NOT BETWEEN 0 AND 100 THEN 'clamped'
    WHEN n.discount_percent::DECIMAL(38, 24) <> v.discount_percent * 100 THEN 'rounded'
    ELSE 'exact'
END AS handling
FROM sales_feed f JOIN trimmed t USING (line_no) JOIN numbers n USING (line_no)
JOIN typed v USING (line_no)
GROUP BY ALL
