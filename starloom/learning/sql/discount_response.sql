SELECT category_name, count(*) AS items,
    if(var_pop(discount_percent) > 0, regr_slope(quantity, discount_percent), NULL) AS slope,
    avg(quantity) - slope * avg(discount_percent) AS intercept,
    slope * slope * var_pop(discount_percent) / nullif(var_pop(quantity), 0) AS r_squared,
    intercept + slope * 0.2 AS units_at_20
FROM fact_sale_item JOIN dim_product USING (product_id) JOIN dim_category USING (category_id)
WHERE quantity > 0 AND discount_percent BETWEEN 0 AND 1
GROUP BY category_name
