-- stored_keys: the key of every stored row. stored_references: every id that refers to one.
stored_keys (table_name, column_name, id) AS (
    SELECT 'dim_channel', 'channel_id', channel_id FROM dim_channel
    UNION ALL SELECT 'dim_campaign', 'campaign_id', campaign_id FROM dim_campaign
    UNION ALL SELECT 'dim_category', 'category_id', category_id FROM dim_category
    UNION ALL SELECT 'dim_brand', 'brand_id', brand_id FROM dim_brand
    UNION ALL SELECT 'dim_color', 'color_id', color_id FROM dim_color
    UNION ALL SELECT 'dim_size', 'size_id', size_id FROM dim_size
    UNION ALL SELECT 'dim_country', 'country_id', country_id FROM dim_country
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'fact_sale', 'sale_id', sale_id FROM fact_sale
    UNION ALL SELECT 'fact_sale_item', 'item_id', item_id FROM fact_sale_item
),
stored_references (table_name, row_id, column_name, id) AS (
    SELECT 'dim_campaign', campaign_id, 'channel_id', channel_id FROM dim_campaign
    UNION ALL SELECT 'dim_customer', customer_id, 'country_id', country_id FROM dim_customer
    UNION ALL SELECT 'dim_product', product_id,
        unnest(['category_id', 'brand_id', 'color_id', 'size_id']),
        unnest([category_id, brand_id, color_id, size_id]) FROM dim_product
    UNION ALL SELECT 'fact_sale', sale_id,
        unnest(['customer_id', 'campaign_id']), unnest([customer_id, campaign_id]) FROM fact_sale
    UNION ALL SELECT 'fact_sale_item', item_id,
        unnest(['sale_id', 'product_id']), unnest([sale_id, product_id]) FROM fact_sale_item
)
