WITH {{typed_lines}},
described AS (
    SELECT 'sale' AS entity, line_no, sale_id AS entity_id, sale_date,
        ['total_amount', 'customer_id', 'channel', 'channel_campaigns'] AS headings,
        [total_amount::VARCHAR, customer_id::VARCHAR, channel, channel_campaigns] AS details
    FROM sound
    UNION ALL
    SELECT 'item', line_no, item_id, sale_date,
        ['sale_id', 'product_id', 'quantity', 'discount_percent'],
        [sale_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, discount_percent::VARCHAR]
    FROM sound
),
repeats AS (
    SELECT *, first(line_no) OVER w AS kept_line_no, first(details) OVER w AS kept
    FROM described WHERE entity_id IS NOT NULL
    WINDOW w AS (PARTITION BY entity, entity_id, sale_date ORDER BY line_no)
)
SELECT entity, line_no, entity_id, sale_date, kept_line_no,
    array_to_string(
        list_filter(headings, lambda heading, i: details[i] IS DISTINCT FROM kept[i]), ','
    ) AS differing
FROM repeats WHERE details IS DISTINCT FROM kept
