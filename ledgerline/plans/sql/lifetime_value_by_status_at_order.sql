-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, scd2_customer_history
WITH tagged AS (
    SELECT f.customer_id, f.order_id, f.revenue_usd,
           CASE WHEN h.is_active IS NULL THEN 'unknown' WHEN h.is_active THEN 'active' ELSE 'inactive' END AS status_at_order
    FROM fact_lines f
    LEFT JOIN scd2_customer_history h
        ON h.cust_id = f.customer_id AND f.date_key >= h.valid_from AND (h.valid_to IS NULL OR f.date_key < h.valid_to)
    WHERE f.is_valid_sale
)
SELECT customer_id, status_at_order, count(DISTINCT order_id) AS order_count,
       coalesce(CAST(round(sum(CAST(revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE), 0.0) AS revenue_usd
FROM tagged
GROUP BY customer_id, status_at_order
