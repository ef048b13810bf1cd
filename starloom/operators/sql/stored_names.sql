-- stored_names: the members of the six name lookups.
stored_names (dimension, member_id, name) AS (
    SELECT 'channel', channel_id, channel_name FROM dim_channel
    UNION ALL SELECT 'category', category_id, category_name FROM dim_category
    UNION ALL SELECT 'brand', brand_id, brand_name FROM dim_brand
    UNION ALL SELECT 'color', color_id, color_name FROM dim_color
    UNION ALL SELECT 'size', size_id, size_label FROM dim_size
    UNION ALL SELECT 'country', country_id, country_name FROM dim_country
)
