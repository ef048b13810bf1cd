WITH {{typed_lines}},
flags AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start,
        total_amount IS NULL OR total_amount < 0 AS faulty_total_amount,
        quantity IS NULL OR quantity < 1 AS faulty_quantity,
        cost_price IS NULL OR cost_price < 0 AS faulty_cost_price,
        original_price IS NULL OR original_price < 0 AS faulty_original_price,
        COLUMNS(['discount_percent', 'product_name', 'category', 'brand', 'color', 'size', 'channel',
            'channel_campaigns']) IS NULL AS "faulty_\0",
        sale_date IS NULL AS undated,
        list_count([item_id, sale_id, customer_id, product_id]) < 4 AS missing_id,
        country IS NULL AS no_country,
        signup_date IS NULL AND signup_text IS NOT NULL AS unreadable_signup,
        signup_date > sale_date AS signup_after_sale,
        sale_date > received_at::DATE AS sale_after_arrival,
        cost_price > original_price AS cost_above_price
    FROM typed JOIN (SELECT line_no, signup_date AS signup_text FROM feed_texts) USING (line_no)
)
SELECT week_start, rule_name, count(*) AS lines, count(*) FILTER (hit) AS hits, hits / lines AS share
FROM flags UNPIVOT INCLUDE NULLS (hit FOR rule_name IN (COLUMNS(* EXCLUDE (week_start))))
GROUP BY week_start, rule_name
