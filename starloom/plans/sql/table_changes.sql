{{loaded_tables}},
{{stored_names}},
-- table_changes: what loading the lines in batch does to each of the eleven tables.
new_names AS (
    SELECT dimension, name
    FROM batch UNPIVOT (name FOR dimension IN (channel, category, brand, color, size, country))
    EXCEPT SELECT dimension, name FROM stored_names
),
new_campaigns AS (
    SELECT channel, channel_campaigns FROM batch
    EXCEPT SELECT channel_name, campaign_name FROM dim_campaign JOIN dim_channel USING (channel_id)
),
table_counts (table_name, rows_before, inserted, updated) AS (
    SELECT 'dim_' || d, (SELECT count(*) FROM stored_names WHERE dimension = d),
        (SELECT count(*) FROM new_names WHERE dimension = d), 0
    FROM unnest(['channel', 'category', 'brand', 'color', 'size', 'country']) lookups(d)
    UNION ALL
    SELECT 'dim_campaign', (SELECT count(*) FROM dim_campaign), count(*), 0 FROM new_campaigns
    UNION ALL
    SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*) - count(s.customer_id),
        count(s.customer_id) FILTER (
            n IS DISTINCT FROM s OR (s.country IS NULL AND d.country_id IS NOT NULL))
    FROM new_customers n LEFT JOIN stored_customers s ON n.customer_id = s.customer_id
    LEFT JOIN dim_customer d ON n.customer_id = d.customer_id
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(*) - count(s.product_id),
        count(s.product_id) FILTER (n IS DISTINCT FROM s)
    FROM new_products n LEFT JOIN stored_products s ON n.product_id = s.product_id
    UNION ALL
    SELECT 'fact_sale', (SELECT count(*) FROM fact_sale), count(*) - count(s.sale_id),
        count(s.sale_id) FILTER (n IS DISTINCT FROM s)
    FROM new_sales n LEFT JOIN stored_sales s ON n.sale_id = s.sale_id
    UNION ALL
    SELECT 'fact_sale_item', (SELECT count(*) FROM fact_sale_item), count(*) - count(s.item_id),
        count(s.item_id) FILTER (n IS DISTINCT FROM s)
    FROM new_items n LEFT JOIN stored_items s ON n.item_id = s.item_id
),
table_changes AS (SELECT *, rows_before + inserted AS rows_after FROM table_counts)
