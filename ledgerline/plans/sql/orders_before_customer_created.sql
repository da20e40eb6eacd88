-- uses: clean_customers, normalize_orders
SELECT o.order_id, o.cust_id, o.order_ts, c.created_at, date_diff('day', o.order_date, c.created_at) AS days_early
FROM normalize_orders o JOIN clean_customers c ON c.cust_id = o.cust_id
WHERE o.order_ts < CAST(c.created_at AS TIMESTAMP)
