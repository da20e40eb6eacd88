-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
SELECT * FROM clean_order_lines
