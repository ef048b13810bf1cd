WITH {{typed_lines}},
batch AS (FROM sound),
{{loaded_tables}},
{{stored_names}},
-- A member is known by its names. A campaign's scope is its channel, or the id of an absent one.
old_campaigns AS (
    SELECT campaign_id, channel_name, if(channel_name IS NULL, channel_id, NULL) AS lost_channel,
        campaign_name AS name
    FROM dim_campaign LEFT JOIN dim_channel USING (channel_id)
),
evidence AS (
    SELECT dimension, name, 1 AS stored FROM stored_names
    UNION ALL BY NAME SELECT 'campaign' AS dimension, *, 1 AS stored FROM old_campaigns
    UNION ALL BY NAME SELECT dimension, name, 1 AS lines
        FROM sound UNPIVOT (name FOR dimension IN (channel, category, brand, color, size, country))
    UNION ALL BY NAME SELECT 'campaign' AS dimension, channel AS channel_name,
        channel_campaigns AS name, 1 AS lines FROM sound
    UNION ALL BY NAME SELECT dimension, name, 1 AS uses
        FROM loaded_products UNPIVOT (name FOR dimension IN (category, brand, color, size))
    UNION ALL BY NAME SELECT 'country' AS dimension, country AS name, 1 AS uses
        FROM loaded_customers WHERE country IS NOT NULL
    UNION ALL BY NAME SELECT 'campaign' AS dimension, channel AS channel_name,
        channel_campaigns AS name, 1 AS uses FROM new_sales
    UNION ALL BY NAME SELECT 'campaign' AS dimension, channel_name, lost_channel, name, 1 AS uses
        FROM fact_sale ANTI JOIN new_sales USING (sale_id) JOIN old_campaigns USING (campaign_id)
),
spellings AS (
    SELECT dimension, channel_name, lost_channel, name, count(uses) AS uses,
        (count(stored) = 0, -count(lines), name) AS claim,
        nfc_normalize(lower(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '))) AS folded
    FROM evidence GROUP BY dimension, channel_name, lost_channel, name
),
channels AS (
    SELECT name AS channel_name, first(name) OVER (PARTITION BY folded ORDER BY claim) AS survivor
    FROM spellings WHERE dimension = 'channel'
),
merged AS (
    SELECT dimension, first(name ORDER BY claim) AS member_name, survivor, count(*) AS members,
        sum(uses) AS uses
    FROM spellings LEFT JOIN channels USING (channel_name)
    GROUP BY dimension, folded, survivor, lost_channel
)
SELECT 'dim_' || dimension AS table_name, member_name, survivor AS channel_name, members,
    if(dimension = 'channel', (SELECT count(*) FROM merged c WHERE c.survivor = m.member_name),
        uses)::BIGINT AS referring_rows
FROM merged m
