-- star: the stored items with all their parents.
star AS (
    SELECT *, quantity::DECIMAL(19, 0) * original_price AS gross,
        gross * (1 - discount_percent) AS net,
        quantity::DECIMAL(19, 0) * cost_price AS cost
    FROM fact_sale_item
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id) JOIN dim_brand USING (brand_id)
    JOIN dim_color USING (color_id) JOIN dim_size USING (size_id)
    JOIN fact_sale USING (sale_id)
    JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
    JOIN dim_campaign USING (campaign_id) JOIN dim_channel USING (channel_id)
)
