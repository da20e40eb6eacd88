-- uses: clean_customers, normalize_orders, validate_orders
SELECT order_id, cust_id, prod_id, order_ts, quantity, status, fault_reason FROM validate_orders WHERE is_faulty
