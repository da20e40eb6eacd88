-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, fact_lines, dim_product
WITH RECURSIVE parents AS (
    SELECT category_name AS name, max(parent_category) AS parent
    FROM clean_categories WHERE category_name IS NOT NULL GROUP BY category_name
), chain AS (
    SELECT name AS start_name, name AS cur, [name] AS path FROM parents
    UNION ALL
    SELECT c.start_name, m.parent, list_append(c.path, m.parent)
    FROM chain c JOIN parents m ON m.name = c.cur
    WHERE m.parent IS NOT NULL AND lower(m.parent) <> 'all' AND NOT list_contains(c.path, m.parent)
), sales AS (
    SELECT p.category_name, f.order_id, f.revenue_usd
    FROM fact_lines f JOIN dim_product p ON p.product_id = f.product_id
    WHERE f.is_valid_sale AND p.category_name IS NOT NULL
)
SELECT c.cur AS category_name, count(DISTINCT s.order_id) AS order_count,
       CAST(round(sum(CAST(s.revenue_usd AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue_usd
FROM sales s JOIN chain c ON c.start_name = s.category_name
GROUP BY c.cur
