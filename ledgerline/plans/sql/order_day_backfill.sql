-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
SELECT * FROM clean_order_lines WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
