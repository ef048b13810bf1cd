-- day_*: the rows that each day of the lines in batch would load. new_*: those that last.
day_sales AS (
    FROM (
        FROM batch WHERE sale_id IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY sale_id, sale_date)
    ) WHERE customer_id IS NOT NULL
),
day_items AS (
    FROM (
        FROM batch WHERE item_id IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY item_id, sale_date)
    ) WHERE sale_id IS NOT NULL AND product_id IS NOT NULL
),
new_customers AS (
    SELECT customer_id, first_name, last_name, email, gender, age_range, signup_date, country
    FROM batch WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date DESC, line_no DESC) = 1
),
new_products AS (
    SELECT product_id, product_name, category, brand, color, size, cost_price, original_price
    FROM batch WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, line_no DESC) = 1
),
new_sales AS (
    SELECT sale_id, sale_date, total_amount, customer_id, channel, channel_campaigns
    FROM day_sales QUALIFY sale_date = max(sale_date) OVER (PARTITION BY sale_id)
)
