WITH {{typed_lines}}
SELECT sale_date, count(*) AS lines, count(*) FILTER (faulty) AS faulty_lines,
    count(*) - count(customer_id) AS skipped_for_customer,
    count(*) - count(product_id) AS skipped_for_product,
    count(*) FILTER (sale_id IS NULL OR customer_id IS NULL) AS skipped_for_sale,
    count(*) FILTER (item_id IS NULL OR sale_id IS NULL OR product_id IS NULL) AS skipped_for_item,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
    count(DISTINCT sale_id) AS sales, count(DISTINCT item_id) AS items,
    count(*) FILTER (received_at::DATE - sale_date >= 2) AS late_lines,
    max(received_at::DATE - sale_date)::INTEGER AS max_delay
FROM typed GROUP BY ALL
