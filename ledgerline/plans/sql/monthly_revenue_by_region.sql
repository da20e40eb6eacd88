-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
SELECT year(f.date_key) AS year, month(f.date_key) AS month, c.region,
       count(DISTINCT f.order_id) AS order_count, count(DISTINCT f.customer_id) AS customers,
       sum(f.quantity) AS total_quantity, CAST(round(sum(CAST(f.revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue_usd
FROM fact_lines f JOIN dim_customer c ON c.customer_id = f.customer_id
WHERE f.is_valid_sale
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
