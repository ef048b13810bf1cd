-- channel_sales: the stored sales whose campaign and channel exist.
channel_sales AS (
    FROM fact_sale JOIN dim_campaign USING (campaign_id) JOIN dim_channel USING (channel_id)
)
