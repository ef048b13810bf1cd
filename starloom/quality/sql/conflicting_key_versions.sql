WITH {{typed_lines}},
described AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, sale_date, line_no,
        ['first_name', 'last_name', 'email', 'gender', 'age_range', 'signup_date', 'country']
            AS headings,
        [first_name, last_name, email, gender, age_range, signup_date::VARCHAR, country] AS details
    FROM sound
    UNION ALL
    SELECT 'product', product_id, sale_date, line_no,
        ['product_name', 'category', 'brand', 'color', 'size', 'cost_price', 'original_price'],
        [product_name, category, brand, color, size, cost_price::VARCHAR, original_price::VARCHAR]
    FROM sound
),
grouped AS (
    SELECT entity, entity_id, sale_date, headings, list(DISTINCT details) AS seen,
        count(*) AS lines, max(line_no) AS winning_line_no
    FROM described WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT entity, entity_id, sale_date, len(seen) AS versions, lines, winning_line_no,
    array_to_string(list_filter(headings, lambda heading, i:
        list_bool_or(list_transform(seen, lambda v: v[i] IS DISTINCT FROM seen[1][i]))), ',')
        AS differing
FROM grouped WHERE len(seen) > 1
