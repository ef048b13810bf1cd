WITH RECURSIVE {{stored_names}},
all_rows AS (
    SELECT 'dim_' || dimension AS table_name, member_id AS row_id, name AS unique_value,
        false AS out_of_range FROM stored_names
    UNION ALL SELECT 'dim_campaign', campaign_id, channel_id || ',' || campaign_name, false
        FROM dim_campaign
    UNION ALL SELECT 'dim_customer', customer_id, email, false FROM dim_customer
    UNION ALL SELECT 'dim_product', product_id, NULL, cost_price < 0 OR original_price < 0
        FROM dim_product
    UNION ALL SELECT 'fact_sale', sale_id, NULL, total_amount < 0 FROM fact_sale
    UNION ALL SELECT 'fact_sale_item', item_id, NULL,
        quantity < 1 OR discount_percent NOT BETWEEN 0 AND 1 FROM fact_sale_item
),
links (table_name, row_id, parent_table, parent_id) AS (
    SELECT 'dim_campaign', campaign_id, 'dim_channel', channel_id FROM dim_campaign
    UNION ALL SELECT 'dim_customer', customer_id, 'dim_country', country_id FROM dim_customer
    UNION ALL SELECT 'dim_product', product_id,
        unnest(['dim_category', 'dim_brand', 'dim_color', 'dim_size']),
        unnest([category_id, brand_id, color_id, size_id]) FROM dim_product
    UNION ALL SELECT 'fact_sale', sale_id, unnest(['dim_customer', 'dim_campaign']),
        unnest([customer_id, campaign_id]) FROM fact_sale
    UNION ALL SELECT 'fact_sale_item', item_id, unnest(['fact_sale', 'dim_product']),
        unnest([sale_id, product_id]) FROM fact_sale_item
),
orphans AS (
    SELECT DISTINCT table_name, row_id, true AS orphan
    FROM links ANTI JOIN all_rows p ON p.table_name = parent_table AND p.row_id = parent_id
    WHERE parent_id IS NOT NULL
),
own_faults AS (
    SELECT table_name, row_id, CASE
        WHEN out_of_range THEN 'range'
        WHEN unique_value IS NOT NULL
            AND row_id > min(row_id) OVER (PARTITION BY table_name, unique_value) THEN 'duplicate'
        WHEN orphan THEN 'absent_parent'
    END AS reason
    FROM all_rows LEFT JOIN orphans USING (table_name, row_id)
),
fallen AS (
    SELECT *, 0 AS depth FROM own_faults WHERE reason IS NOT NULL
    UNION
    SELECT l.table_name, l.row_id, 'rejected_parent', depth + 1
    FROM links l JOIN fallen p ON p.table_name = parent_table AND p.row_id = parent_id
)
SELECT table_name, row_id, arg_min(reason, depth) AS reason, min(depth) AS depth
FROM fallen GROUP BY ALL
