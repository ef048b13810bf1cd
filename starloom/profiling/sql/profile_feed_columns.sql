WITH {{feed_cells}}
SELECT column_name, count(*) AS lines, count(*) - count(present) AS missing,
    count(DISTINCT present) AS distinct_values,
    count(*) FILTER (present <> trim(present, E' \t\r\n')) AS padded,
    min(present) AS min_text, max(present) AS max_text,
    min(length(present))::INTEGER AS min_length, max(length(present))::INTEGER AS max_length,
    avg(length(present)) AS mean_length
FROM cells GROUP BY ALL
