WITH {{typed_lines}},
batch AS (FROM sound WHERE sale_date BETWEEN '2025-06-13' AND '2025-07-31'),
{{loaded_tables}}
{{daily_channel_summary}}
