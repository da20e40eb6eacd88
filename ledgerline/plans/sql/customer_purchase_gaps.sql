-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
WITH days AS (
    SELECT DISTINCT f.customer_id, f.date_key
    FROM fact_lines f
    WHERE f.is_valid_sale AND f.date_key IS NOT NULL
      AND f.customer_id IN (SELECT customer_id FROM dim_customer)
), gaps AS (
    SELECT customer_id, date_key,
           date_diff('day', lag(date_key) OVER (PARTITION BY customer_id ORDER BY date_key), date_key) AS gap
    FROM days
)
SELECT customer_id, count(*) AS purchase_days, min(date_key) AS first_purchase, max(date_key) AS last_purchase,
       CAST(date_diff('day', min(date_key), max(date_key)) AS DOUBLE) / CAST(count(*) - 1 AS DOUBLE) AS mean_gap_days,
       max(gap) AS max_gap_days
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
