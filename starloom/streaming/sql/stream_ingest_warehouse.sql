WITH {{typed_lines}},
batch AS (FROM sound WHERE list_count([item_id, sale_id, customer_id, product_id]) = 4),
{{loaded_tables}}
{{daily_channel_summary}}
