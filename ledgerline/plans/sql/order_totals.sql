-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
SELECT order_id, min(date_key) AS first_date, count(*) AS lines,
       count(*) FILTER (WHERE is_valid_sale) AS valid_lines,
       coalesce(sum(quantity) FILTER (WHERE is_valid_sale), 0.0) AS quantity,
       coalesce(CAST(round(sum(CAST(revenue_usd AS DECIMAL(18,4))) FILTER (WHERE is_valid_sale), 2) AS DOUBLE), 0.0) AS revenue_usd,
       count(DISTINCT customer_id) AS customers
FROM fact_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
