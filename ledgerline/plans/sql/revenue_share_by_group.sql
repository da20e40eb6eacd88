-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product, dim_customer
WITH g AS (
    SELECT p.category_group, coalesce(sum(CAST(f.revenue_usd AS DECIMAL(18,4))), 0) AS rev
    FROM fact_lines f JOIN dim_product p ON p.product_id = f.product_id
    WHERE f.is_valid_sale
    GROUP BY p.category_group
)
SELECT category_group, CAST(round(rev, 2) AS DOUBLE) AS revenue_usd,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share
FROM g
