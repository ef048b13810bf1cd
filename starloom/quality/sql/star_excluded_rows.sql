WITH {{named_tables}},
{{star_rows}}
SELECT sale_id, item_id, CASE
        WHEN s.sale_id IS NULL THEN 'no_sale'
        WHEN c.customer_id IS NULL THEN 'no_customer'
        WHEN country IS NULL THEN 'no_country'
        WHEN p.product_id IS NULL THEN 'no_product'
        WHEN category || brand || color || size IS NULL THEN 'no_product_lookup'
        WHEN channel_campaigns IS NULL THEN 'no_campaign'
        ELSE 'no_channel'
    END AS reason,
    (quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent))::DECIMAL(28, 6) AS net
FROM stored_items ANTI JOIN star USING (item_id)
LEFT JOIN stored_sales s USING (sale_id) LEFT JOIN stored_customers c USING (customer_id)
LEFT JOIN stored_products p USING (product_id)
UNION ALL
SELECT sale_id, NULL, 'no_items', NULL FROM fact_sale ANTI JOIN fact_sale_item USING (sale_id)
