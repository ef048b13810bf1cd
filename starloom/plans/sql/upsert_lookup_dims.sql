WITH {{typed_lines}},
{{stored_names}},
seen AS (
    SELECT dimension, name, count(*) AS lines
    FROM sound UNPIVOT (name FOR dimension IN (channel, category, brand, color, size, country))
    GROUP BY ALL
),
taken (dimension, id) AS (
    SELECT dimension, member_id FROM stored_names
    UNION SELECT 'channel', channel_id FROM dim_campaign
    UNION SELECT 'country', country_id FROM dim_customer
    UNION SELECT unnest(['category', 'brand', 'color', 'size']),
        unnest([category_id, brand_id, color_id, size_id]) FROM dim_product
),
members AS (FROM stored_names FULL JOIN seen USING (dimension, name))
SELECT dimension, name AS member_name,
    coalesce(m.member_id, (SELECT greatest(max(id), 0) FROM taken t WHERE t.dimension = m.dimension)
        + row_number() OVER (PARTITION BY dimension, m.member_id ORDER BY name)) AS member_id,
    row_number() OVER (PARTITION BY dimension ORDER BY m.member_id NULLS LAST, name) AS id_rank,
    m.member_id IS NULL AS is_new, coalesce(lines, 0) AS lines
FROM members m
