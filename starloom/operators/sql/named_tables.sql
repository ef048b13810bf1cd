-- stored_*: the four growing tables with names in place of lookup ids.
stored_customers AS (
    SELECT customer_id, first_name, last_name, email, gender, age_range, signup_date,
        country_name AS country
    FROM dim_customer LEFT JOIN dim_country USING (country_id)
),
stored_products AS (
    SELECT product_id, product_name, category_name AS category, brand_name AS brand,
        color_name AS color, size_label AS size, cost_price, original_price
    FROM dim_product
    LEFT JOIN dim_category USING (category_id) LEFT JOIN dim_brand USING (brand_id)
    LEFT JOIN dim_color USING (color_id) LEFT JOIN dim_size USING (size_id)
),
stored_sales AS (
    SELECT sale_id, sale_date, total_amount, customer_id,
        channel_name AS channel, campaign_name AS channel_campaigns
    FROM fact_sale LEFT JOIN dim_campaign USING (campaign_id) LEFT JOIN dim_channel USING (channel_id)
),
stored_items AS (SELECT item_id, sale_id, product_id, quantity, discount_percent FROM fact_sale_item)
