-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, asof_rate_match
SELECT l.currency, count(*) AS lines,
       count(*) FILTER (WHERE l.rate_to_usd IS NOT NULL AND m.rate_date = l.order_date) AS same_day,
       count(*) FILTER (WHERE l.rate_to_usd IS NOT NULL AND m.rate_date < l.order_date) AS carried,
       count(*) FILTER (WHERE l.rate_to_usd IS NULL) AS unpriced,
       max(m.days_stale) FILTER (WHERE l.rate_to_usd IS NOT NULL) AS max_days_stale
FROM clean_order_lines l
LEFT JOIN asof_rate_match m ON m.currency = l.currency AND m.order_date = l.order_date
GROUP BY l.currency
