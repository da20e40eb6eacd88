-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
-- The fact's columns without the surrogate key.
SELECT order_id, cust_id AS customer_id, prod_id AS product_id, order_date AS date_key, order_ts, status,
       quantity, currency, price AS unit_price_local, rate_to_usd, unit_price_usd, revenue_usd,
       is_faulty, fault_reason, is_valid_sale
FROM clean_order_lines
