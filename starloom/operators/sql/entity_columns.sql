-- entity_columns: the cells that describe each entity.
entity_columns (entity, column_name) AS (
    SELECT 'customer',
        unnest(['first_name', 'last_name', 'email', 'gender', 'age_range', 'signup_date', 'country'])
    UNION ALL SELECT 'product',
        unnest(['product_name', 'category', 'brand', 'color', 'size', 'cost_price', 'original_price'])
    UNION ALL SELECT 'sale',
        unnest(['sale_date', 'total_amount', 'customer_id', 'channel', 'channel_campaigns'])
    UNION ALL SELECT 'item', unnest(['sale_id', 'product_id', 'quantity', 'discount_percent'])
)
