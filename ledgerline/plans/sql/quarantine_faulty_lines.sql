-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
SELECT order_id, cust_id, prod_id, order_ts, quantity, status, fault_reason FROM clean_order_lines WHERE is_faulty
