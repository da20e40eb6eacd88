-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, standardized_deliveries, incremental_fact_merge
SELECT * FROM incremental_fact_merge
