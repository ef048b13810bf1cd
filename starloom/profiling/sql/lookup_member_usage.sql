WITH {{typed_lines}},
{{stored_names}},
named AS (
    SELECT dimension, member_id, name, count(line_no) AS feed_lines
    FROM stored_names LEFT JOIN (
        FROM sound UNPIVOT (name FOR dimension IN (channel, category, brand, color, size, country))
    ) USING (dimension, name)
    GROUP BY ALL
    UNION ALL
    SELECT 'channel_campaigns', campaign_id, campaign_name, count(line_no)
    FROM dim_campaign LEFT JOIN dim_channel USING (channel_id)
    LEFT JOIN sound ON channel = channel_name AND channel_campaigns = campaign_name
    GROUP BY ALL
),
uses (dimension, member_id) AS (
    SELECT 'channel', channel_id FROM dim_campaign
    UNION ALL SELECT 'channel_campaigns', campaign_id FROM fact_sale
    UNION ALL SELECT 'country', country_id FROM dim_customer
    UNION ALL SELECT unnest(['category', 'brand', 'color', 'size']),
        unnest([category_id, brand_id, color_id, size_id]) FROM dim_product
)
SELECT dimension, member_id, name AS member_name, count(uses.member_id) AS stored_rows, feed_lines,
    count(uses.member_id) + feed_lines = 0 AS is_unused
FROM named LEFT JOIN uses USING (dimension, member_id)
GROUP BY dimension, member_id, name, feed_lines
