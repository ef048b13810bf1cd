WITH {{typed_lines}},
described (entity, id, details) AS (
    SELECT 'customer', customer_id,
        to_json((first_name, last_name, email, gender, age_range, signup_date, country)) FROM typed
    UNION ALL SELECT 'product', product_id,
        to_json((product_name, category, brand, color, size, cost_price, original_price)) FROM typed
    UNION ALL SELECT 'sale', sale_id,
        to_json((sale_date, total_amount, customer_id, channel, channel_campaigns)) FROM typed
    UNION ALL SELECT 'item', item_id,
        to_json((sale_id, product_id, quantity, discount_percent)) FROM typed
    UNION ALL SELECT 'line', item_id, to_json(whole)
        FROM (SELECT * EXCLUDE (line_no, received_at) FROM typed) whole
),
per_id AS (
    SELECT entity, id, count(id) AS n, count(DISTINCT details) FILTER (id IS NOT NULL) AS v
    FROM described GROUP BY ALL
)
SELECT entity, sum(n)::BIGINT AS lines, count(id) AS ids, sum(v)::BIGINT AS versions,
    count(*) FILTER (n > 1) AS repeated_ids, count(*) FILTER (v > 1) AS conflicting_ids,
    max(n) AS max_lines
FROM per_id GROUP BY ALL
