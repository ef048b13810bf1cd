WITH {{typed_lines}},
distinct_lines AS (SELECT DISTINCT * EXCLUDE (line_no, received_at) FROM typed),
picked AS (
    SELECT mask, list_filter(
        [customer_id, item_id, product_id, sale_date - DATE '1970-01-01', sale_id],
        lambda x, i: mask & (1 << (i - 1)) > 0) AS parts
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM distinct_lines) WHERE bit_count(mask) <= 3
),
counts AS (
    SELECT mask, count(*) AS total_rows, count(*) FILTER (list_count(parts) < len(parts)) AS null_rows,
        count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS distinct_keys,
        distinct_keys = total_rows AS is_key, distinct_keys >= 0.9 * total_rows AS is_near_key
    FROM picked GROUP BY mask
)
SELECT array_to_string(list_filter(['customer_id', 'item_id', 'product_id', 'sale_date', 'sale_id'],
        lambda x, i: mask & (1 << (i - 1)) > 0), ',') AS column_names,
    * EXCLUDE (mask),
    is_near_key AND NOT EXISTS (
        FROM counts s WHERE s.is_near_key AND s.mask < c.mask AND s.mask & c.mask = s.mask
    ) AS is_minimal
FROM counts c
