WITH {{typed_lines}}
SELECT line_no, country_id, category_id, brand_id, color_id, size_id, h.channel_id, campaign_id,
    list_count([category_id, brand_id, color_id, size_id, h.channel_id, campaign_id]) = 6 AS resolved
FROM typed
LEFT JOIN dim_country ON country = country_name
LEFT JOIN dim_category ON category = category_name
LEFT JOIN dim_brand ON brand = brand_name
LEFT JOIN dim_color ON color = color_name
LEFT JOIN dim_size ON size = size_label
LEFT JOIN dim_channel h ON channel = channel_name
LEFT JOIN dim_campaign c ON c.channel_id = h.channel_id AND channel_campaigns = campaign_name
