WITH {{typed_lines}},
broken AS (FROM typed WHERE faulty AND sale_date IS NOT NULL),
product_donors AS (
    SELECT DISTINCT ON (b.line_no) b.line_no, d.* EXCLUDE (line_no)
    FROM broken b JOIN sound d ON d.product_id = b.product_id
    ORDER BY b.line_no, d.sale_date = b.sale_date DESC, d.sale_date DESC, d.line_no DESC
),
sale_donors AS (
    SELECT DISTINCT ON (b.line_no) b.line_no, d.total_amount, d.channel, d.channel_campaigns
    FROM broken b JOIN sound d USING (sale_id)
    ORDER BY b.line_no, d.sale_date = b.sale_date DESC, d.sale_date DESC, d.line_no
),
item_donors AS (
    SELECT DISTINCT ON (b.line_no) b.line_no, d.quantity, d.discount_percent
    FROM broken b JOIN sound d USING (item_id)
    ORDER BY b.line_no, d.sale_date = b.sale_date DESC, d.sale_date DESC, d.line_no
),
filled AS (
    WITH {{named_tables}}
    SELECT b.* EXCLUDE (faulty) REPLACE (
        coalesce(if(b.total_amount >= 0, b.total_amount, NULL), s.total_amount,
            if(ss.total_amount >= 0, ss.total_amount, NULL)) AS total_amount,
        coalesce(if(b.cost_price >= 0, b.cost_price, NULL), p.cost_price,
            if(sp.cost_price >= 0, sp.cost_price, NULL)) AS cost_price,
        coalesce(if(b.original_price >= 0, b.original_price, NULL), p.original_price,
            if(sp.original_price >= 0, sp.original_price, NULL)) AS original_price,
        coalesce(if(b.quantity >= 1, b.quantity, NULL), i.quantity,
            if(si.quantity >= 1, si.quantity, NULL)) AS quantity,
        coalesce(b.discount_percent, i.discount_percent,
            if(si.discount_percent BETWEEN 0 AND 1, si.discount_percent, NULL)) AS discount_percent,
        coalesce(b.channel, s.channel, ss.channel) AS channel,
        coalesce(b.channel_campaigns, s.channel_campaigns, ss.channel_campaigns) AS channel_campaigns,
        coalesce(b.product_name, p.product_name, sp.product_name) AS product_name,
        coalesce(b.category, p.category, sp.category) AS category,
        coalesce(b.brand, p.brand, sp.brand) AS brand,
        coalesce(b.color, p.color, sp.color) AS color,
        coalesce(b.size, p.size, sp.size) AS size)
    FROM broken b
    LEFT JOIN product_donors p ON p.line_no = b.line_no
    LEFT JOIN sale_donors s ON s.line_no = b.line_no
    LEFT JOIN item_donors i ON i.line_no = b.line_no
    LEFT JOIN stored_products sp ON sp.product_id = b.product_id
    LEFT JOIN stored_sales ss ON ss.sale_id = b.sale_id
    LEFT JOIN stored_items si ON si.item_id = b.item_id
),
judged AS (
    SELECT *, (total_amount + cost_price + original_price + quantity + discount_percent)
        || product_name || category || brand || color || size || channel || channel_campaigns
        IS NOT NULL AS mended
    FROM filled
),
batch AS (FROM sound UNION ALL BY NAME FROM judged WHERE mended),
{{loaded_tables}},
days AS (
    SELECT sale_date, count(*) FILTER (mended) AS mended_lines,
        count(*) FILTER (NOT mended) AS unmended_lines
    FROM judged GROUP BY ALL
),
per_sale AS (
    SELECT sale_id, count(*) AS items,
        sum(quantity::DECIMAL(19, 0) * original_price * (1 - discount_percent)) AS net
    FROM loaded_items LEFT JOIN loaded_products USING (product_id) GROUP BY ALL
)
SELECT days.*, count(sale_id) AS sales, coalesce(sum(total_amount), 0) AS total_amount,
    coalesce(sum(items), 0)::BIGINT AS items, coalesce(sum(net), 0)::DECIMAL(38, 6) AS net
FROM days LEFT JOIN loaded_sales USING (sale_date) LEFT JOIN per_sale USING (sale_id)
GROUP BY ALL
