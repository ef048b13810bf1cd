WITH {{star_rows}},
bands AS (
    SELECT category_name, CASE
            WHEN discount_percent > 0.50 THEN 'clearance' WHEN discount_percent > 0.25 THEN 'deep'
            WHEN discount_percent > 0.10 THEN 'medium' WHEN discount_percent > 0 THEN 'light'
            ELSE 'none'
        END AS band,
        count(*) AS items, sum(quantity)::BIGINT AS units,
        count(*) FILTER (net < cost) AS loss_items, coalesce(sum(net), 0) AS net,
        coalesce(sum(gross - net), 0) AS discount, coalesce(sum(net - cost), 0) AS margin
    FROM star GROUP BY ALL
)
SELECT *, items / sum(items) OVER (PARTITION BY category_name) AS item_share FROM bands
