-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
SELECT c.region, count(*) AS lines, count(*) FILTER (WHERE f.status = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE f.status = 'cancelled') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS cancel_rate
FROM fact_lines f JOIN dim_customer c ON c.customer_id = f.customer_id
WHERE NOT f.is_faulty AND f.status IS NOT NULL
GROUP BY c.region
