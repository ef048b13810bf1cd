WITH sums AS (
    SELECT sale_id, total_amount, count(item_id) AS items,
        count(item_id) - count(original_price) AS unpriced_items,
        coalesce(sum(quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent)), 0)
            AS items_net
    FROM fact_sale LEFT JOIN fact_sale_item USING (sale_id) LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT *, total_amount - items_net AS difference, CASE
    WHEN items = 0 THEN 'no_items'
    WHEN unpriced_items > 0 THEN 'unpriced'
    WHEN difference > 0.01 THEN 'over'
    WHEN difference < -0.01 THEN 'under'
    ELSE 'match'
END AS status
FROM sums
