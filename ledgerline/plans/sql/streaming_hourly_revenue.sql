-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
SELECT date_trunc('hour', order_ts) AS window_start, count(*) AS lines,
       CAST(round(sum(CAST(revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue_usd
FROM clean_order_lines
WHERE is_valid_sale AND order_ts IS NOT NULL
GROUP BY 1
