WITH {{feed_cells}},
counts AS (
    SELECT column_name, present, count(*) AS lines FROM cells WHERE present IS NOT NULL GROUP BY ALL
)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY lines DESC, present))::INTEGER AS place,
    present AS raw_value, lines, lines / sum(lines) OVER (PARTITION BY column_name) AS share
FROM counts QUALIFY place <= 10
