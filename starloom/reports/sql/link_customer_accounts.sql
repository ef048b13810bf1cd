WITH RECURSIVE {{feed_texts}},
uses AS (
    SELECT DISTINCT customer_id, translate(trim(email, E' \t\r\n'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM dim_customer UNION SELECT customer_id, email FROM feed_texts)
    WHERE customer_id IS NOT NULL
),
personal AS (FROM uses WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 10),
links AS MATERIALIZED (
    SELECT a.customer_id AS other, b.customer_id AS next FROM personal a JOIN personal b USING (address)
),
reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT customer_id, next FROM reached JOIN links USING (other)
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL
