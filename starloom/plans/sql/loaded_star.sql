loaded_star AS (
    SELECT item_id, sale_id, sale_date, total_amount, quantity, discount_percent,
        (quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent))::DECIMAL(28, 6) AS net,
        customer_id, email, signup_date, country AS country_name, product_id, product_name,
        category AS category_name, brand AS brand_name, color AS color_name, size AS size_label,
        cost_price, original_price, channel AS channel_name, channel_campaigns AS campaign_name
    FROM loaded_items JOIN loaded_sales USING (sale_id)
    JOIN loaded_customers USING (customer_id) JOIN loaded_products USING (product_id)
    WHERE country || category || brand || color || size || channel IS NOT NULL
)
