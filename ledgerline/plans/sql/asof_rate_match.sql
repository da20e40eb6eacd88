-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
WITH pairs AS (
    SELECT DISTINCT currency, order_date FROM clean_order_lines WHERE currency IS NOT NULL AND order_date IS NOT NULL
)
SELECT p.currency, p.order_date, r.rate_date, r.rate_to_usd,
       date_diff('day', r.rate_date, p.order_date) AS days_stale
FROM pairs p
ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL) r
    ON p.currency = r.currency AND p.order_date >= r.rate_date
