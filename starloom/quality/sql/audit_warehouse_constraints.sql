WITH {{stored_ids}},
{{stored_names}},
labelled AS (
    SELECT 'dim_' || dimension AS table_name,
        if(dimension = 'size', 'size_label', dimension || '_name') AS column_name, name
    FROM stored_names
),
tests (table_name, kind, column_names, broken) AS (
    SELECT table_name, 'primary_key', column_name,
        id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1 FROM stored_keys
    UNION ALL SELECT table_name, 'unique', column_name,
        count(name) OVER (PARTITION BY table_name, name) > 1 FROM labelled
    UNION ALL SELECT 'dim_campaign', 'unique', 'channel_id,campaign_name',
        count(channel_id || campaign_name) OVER (PARTITION BY channel_id, campaign_name) > 1
        FROM dim_campaign
    UNION ALL SELECT 'dim_customer', 'unique', 'email',
        count(email) OVER (PARTITION BY email) > 1 FROM dim_customer
    UNION ALL SELECT table_name, 'foreign_key', column_name, id IS NOT NULL AND NOT EXISTS (
        FROM stored_keys k WHERE k.column_name = r.column_name AND k.id = r.id)
        FROM stored_references r
    UNION ALL SELECT table_name, 'not_null', column_name, name IS NULL FROM labelled
    UNION ALL SELECT table_name, 'not_null', column_name, id IS NULL
        FROM stored_references WHERE column_name <> 'country_id'
    UNION ALL SELECT 'dim_campaign', 'not_null', 'campaign_name', campaign_name IS NULL
        FROM dim_campaign
    UNION ALL SELECT 'dim_product', unnest(['not_null', 'range', 'range']),
        unnest(['product_name', 'cost_price', 'original_price']),
        unnest([product_name IS NULL, cost_price < 0, original_price < 0]) FROM dim_product
    UNION ALL SELECT 'fact_sale', unnest(['not_null', 'not_null', 'range']),
        unnest(['sale_date', 'total_amount', 'total_amount']),
        unnest([sale_date IS NULL, total_amount IS NULL, total_amount < 0]) FROM fact_sale
    UNION ALL SELECT 'fact_sale_item', unnest(['not_null', 'not_null', 'range', 'range']),
        unnest(['quantity', 'discount_percent', 'quantity', 'discount_percent']),
        unnest([quantity IS NULL, discount_percent IS NULL, quantity < 1,
            discount_percent NOT BETWEEN 0 AND 1]) FROM fact_sale_item
)
SELECT table_name, kind, column_names, count(*) AS rows_checked,
    count(*) FILTER (broken) AS violations
FROM tests GROUP BY ALL
