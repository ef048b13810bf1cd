{{feed_texts}},
-- trimmed: those cells without padding. numbers: the numeric ones that are well formed.
trimmed AS (
    SELECT line_no,
        trim(COLUMNS(['sale_date', 'signup_date', 'total_amount', 'quantity', 'discount_percent',
            'cost_price', 'original_price', 'country', 'category', 'brand', 'color', 'size',
            'channel', 'channel_campaigns']), E' \t\r\n')
    FROM feed_texts
),
numbers AS (
    SELECT line_no, nullif(regexp_extract(COLUMNS(* EXCLUDE (line_no)),
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$'), '') AS "\0"
    FROM (
        SELECT line_no, total_amount, quantity,
            coalesce(cost_price, '0') AS cost_price,
            coalesce(original_price, '0') AS original_price,
            trim(replace(coalesce(nullif(regexp_replace(discount_percent, '%$', ''), ''), '0'),
                ',', '.'), E' \t\r\n') AS discount_percent
        FROM trimmed
    )
),
line_values AS (
    SELECT f.line_no, f.received_at, f.item_id, f.sale_id,
        CASE WHEN regexp_matches(t.sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
            AND t.sale_date >= '0001' THEN try_cast(t.sale_date[:10] AS DATE) END AS sale_date,
        try_cast(try_cast(n.total_amount AS DECIMAL(18, 2)) AS DECIMAL(10, 2)) AS total_amount,
        try_cast(trunc(try_cast(n.quantity AS DECIMAL(38, 24))) AS INTEGER) AS quantity,
        CAST(CASE
            WHEN CAST(n.discount_percent AS DOUBLE) <= 0 THEN 0
            WHEN CAST(n.discount_percent AS DOUBLE) >= 100 THEN 1
            ELSE try_cast(n.discount_percent AS DECIMAL(18, 2)) * 0.01
        END AS DECIMAL(5, 4)) AS discount_percent,
        f.customer_id, f.first_name, f.last_name, f.email, f.gender, f.age_range,
        CASE WHEN regexp_matches(t.signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
            AND t.signup_date >= '0001' THEN try_cast(t.signup_date[:10] AS DATE) END AS signup_date,
        nullif(t.country, '') AS country,
        f.product_id, f.product_name,
        nullif(t.category, '') AS category, nullif(t.brand, '') AS brand,
        nullif(t.color, '') AS color, nullif(t.size, '') AS size,
        try_cast(try_cast(n.cost_price AS DECIMAL(18, 2)) AS DECIMAL(10, 2)) AS cost_price,
        try_cast(try_cast(n.original_price AS DECIMAL(18, 2)) AS DECIMAL(10, 2)) AS original_price,
        nullif(t.channel, '') AS channel, nullif(t.channel_campaigns, '') AS channel_campaigns
    FROM feed_texts f JOIN trimmed t USING (line_no) JOIN numbers n USING (line_no)
),
-- typed: every line's values. sound: the dated lines without a faulty cell.
typed AS MATERIALIZED (
    SELECT *, NOT coalesce(
        total_amount >= 0 AND quantity >= 1 AND cost_price >= 0 AND original_price >= 0
        AND discount_percent IS NOT NULL
        AND product_name || category || brand || color || size || channel || channel_campaigns
            IS NOT NULL, false) AS faulty
    FROM line_values
),
sound AS (SELECT * EXCLUDE (faulty) FROM typed WHERE sale_date IS NOT NULL AND NOT faulty)
