-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer, customer_order_summary
WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', first_sale_date) AS DATE) AS cohort_month FROM customer_order_summary
), activity AS (
    SELECT DISTINCT f.customer_id, c.cohort_month,
           date_diff('month', c.cohort_month, CAST(date_trunc('month', f.date_key) AS DATE)) AS months_since
    FROM fact_lines f JOIN cohorts c ON c.customer_id = f.customer_id
    WHERE f.is_valid_sale AND f.date_key IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT a.cohort_month, a.months_since, count(*) AS customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM activity a JOIN sizes s ON s.cohort_month = a.cohort_month
GROUP BY a.cohort_month, a.months_since, s.cohort_size
