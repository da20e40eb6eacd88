-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
SELECT f.customer_id, min(f.date_key) AS first_sale_date, max(f.date_key) AS last_sale_date,
       count(DISTINCT f.order_id) AS order_count,
       count(DISTINCT date_trunc('month', f.date_key)) AS active_months,
       coalesce(CAST(round(sum(CAST(f.revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE), 0.0) AS revenue_usd,
       count(DISTINCT f.order_id) >= 2 AS is_repeat
FROM fact_lines f
WHERE f.is_valid_sale AND f.customer_id IN (SELECT customer_id FROM dim_customer)
GROUP BY f.customer_id
