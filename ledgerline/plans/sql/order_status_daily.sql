-- uses: clean_customers, normalize_orders, validate_orders
SELECT order_date, status, count(*) AS lines,
       count(*) FILTER (WHERE is_faulty) AS faulty,
       count(*) FILTER (WHERE is_valid_sale) AS valid_sales
FROM validate_orders
GROUP BY order_date, status
