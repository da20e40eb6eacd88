-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
WITH cu AS (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id),
pu AS (SELECT product_id, count(*) AS n FROM dim_product GROUP BY product_id),
t AS (
    SELECT 'customer_id_unique' AS test, (SELECT coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR n > 1), 0) FROM cu) AS failing
    UNION ALL
    SELECT 'product_id_unique', (SELECT coalesce(sum(n) FILTER (WHERE product_id IS NULL OR n > 1), 0) FROM pu)
    UNION ALL
    SELECT 'fact_customer_known', (SELECT count(*) FROM fact_lines
        WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
    UNION ALL
    SELECT 'fact_product_known', (SELECT count(*) FROM fact_lines
        WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
    UNION ALL
    SELECT 'quantity_positive', (SELECT count(*) FROM fact_lines WHERE quantity IS NULL OR quantity <= 0)
    UNION ALL
    SELECT 'rate_present', (SELECT count(*) FROM fact_lines WHERE rate_to_usd IS NULL)
)
SELECT test, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM t
