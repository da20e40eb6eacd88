-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
SELECT f.product_id, f.date_key, count(DISTINCT f.order_id) AS order_count, sum(f.quantity) AS units,
       CAST(round(sum(CAST(f.revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue_usd
FROM fact_lines f WHERE f.is_valid_sale
GROUP BY f.product_id, f.date_key
