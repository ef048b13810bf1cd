-- feed_texts: the feed with missing cells as null.
feed_texts AS (
    SELECT line_no, received_at, item_id, sale_id, customer_id, product_id,
        CASE WHEN COLUMNS(* EXCLUDE (line_no, received_at, item_id, sale_id, customer_id, product_id))
            NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN COLUMNS(* EXCLUDE (line_no, received_at, item_id, sale_id, customer_id, product_id)) END
    FROM sales_feed
)
