WITH {{typed_lines}},
seen AS (
    SELECT channel AS channel_name, channel_campaigns AS campaign_name, count(*) AS lines
    FROM sound GROUP BY ALL
),
campaigns AS (
    SELECT campaign_id AS stored_id, channel_name, campaign_name, lines
    FROM dim_campaign LEFT JOIN dim_channel USING (channel_id)
    FULL JOIN seen USING (channel_name, campaign_name)
)
SELECT row_number() OVER (
        ORDER BY stored_id NULLS LAST, channel_id NULLS LAST, channel_name, campaign_name) AS id_rank,
    coalesce(stored_id, id_rank - (SELECT count(*) FROM dim_campaign) + greatest(0,
        (SELECT max(campaign_id) FROM dim_campaign), (SELECT max(campaign_id) FROM fact_sale)))
        AS campaign_id,
    channel_name, campaign_name, stored_id IS NULL AS is_new, coalesce(lines, 0) AS lines
FROM campaigns LEFT JOIN dim_channel USING (channel_name)
