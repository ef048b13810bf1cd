WITH {{star_rows}}
SELECT sale_id, item_id, sale_date, quantity, discount_percent, total_amount,
    (discount_percent > 0)::INTEGER AS discounted,
    (discount_percent * original_price)::DECIMAL(18, 6) AS discount_applied,
    (original_price - discount_applied)::DECIMAL(18, 6) AS unit_price,
    gross::DECIMAL(21, 2) AS gross_amount, net::DECIMAL(28, 6) AS item_total,
    customer_id, first_name, last_name, email, gender, age_range, signup_date, country_name,
    product_id, product_name, category_name, brand_name, color_name, size_label,
    cost_price, original_price, channel_name, campaign_name
FROM star
