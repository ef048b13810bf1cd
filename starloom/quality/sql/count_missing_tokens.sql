WITH {{feed_cells}}
SELECT column_name, raw_value AS token, count(*) AS lines,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    count(*) / (SELECT count(*) FROM sales_feed) AS share
FROM cells WHERE present IS NULL GROUP BY column_name, raw_value
