WITH {{typed_lines}},
counted AS (
    SELECT *, quantity::DECIMAL(19, 0) * original_price AS gross FROM sound WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date DESC, line_no) = 1
)
SELECT sale_date, channel, count(*) AS items, sum(quantity)::BIGINT AS units,
    count(*) FILTER (discount_percent > 0) AS discounted_items,
    sum(gross) AS gross, sum(gross * (1 - discount_percent)) AS net
FROM counted GROUP BY ALL
