-- uses: clean_customers, normalize_orders, validate_orders
SELECT order_date, count(*) AS lines, count(*) FILTER (WHERE is_faulty) AS faulty,
       CAST(count(*) FILTER (WHERE is_faulty) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS reject_rate,
       CAST(count(*) FILTER (WHERE is_faulty) AS DOUBLE) / CAST(count(*) AS DOUBLE) > 0.05 AS above_threshold
FROM validate_orders
GROUP BY order_date
