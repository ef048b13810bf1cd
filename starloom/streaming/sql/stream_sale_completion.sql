WITH {{typed_lines}},
counted AS (
    SELECT *, quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent) AS net
    FROM sound WHERE sale_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY sale_id, sale_date, item_id)
),
running AS (
    SELECT *, first(total_amount) OVER w AS stated, sum(net) OVER w AS so_far
    FROM counted WINDOW w AS (PARTITION BY sale_id, sale_date ORDER BY line_no)
)
SELECT sale_id, sale_date, stated AS total_amount, count(*) AS items, sum(net) AS items_net,
    min(line_no) FILTER (so_far >= stated - 0.01) AS completed_line_no,
    CASE WHEN completed_line_no IS NULL THEN 'open' WHEN items_net - stated > 0.01 THEN 'excess'
        ELSE 'complete' END AS status
FROM running GROUP BY sale_id, sale_date, stated
