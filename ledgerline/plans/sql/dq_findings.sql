-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines
SELECT 'customers' AS entity, 'repeated_cust_id' AS "check",
       (SELECT count(*) - count(DISTINCT cust_id) - max(CASE WHEN cust_id IS NULL THEN 1 ELSE 0 END) FROM customer_snapshots) AS n
UNION ALL
SELECT 'products', 'currency_normalised',
       (SELECT count(*) FROM product_catalog WHERE upper(regexp_replace(currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> currency)
UNION ALL
SELECT 'products', 'unknown_category', (SELECT count(*) FROM clean_products WHERE category_name IS NULL)
UNION ALL
SELECT 'orders', 'duplicates_removed', (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM normalize_orders)
UNION ALL
SELECT 'orders', 'missing_cust_id', (SELECT count(*) FROM normalize_orders WHERE cust_id IS NULL)
UNION ALL
SELECT 'orders', 'bad_quantity',
       (SELECT count(*) FROM normalize_orders WHERE quantity IS NULL OR quantity <= 0 OR quantity % 1 <> 0)
UNION ALL
SELECT 'orders', 'unknown_customer',
       (SELECT count(*) FROM normalize_orders WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM clean_customers))
UNION ALL
SELECT 'orders', 'unknown_product',
       (SELECT count(*) FROM normalize_orders
        WHERE prod_id IS NULL OR prod_id NOT IN (SELECT prod_id FROM product_catalog WHERE prod_id IS NOT NULL))
UNION ALL
SELECT 'orders', 'before_customer_created',
       (SELECT count(*) FROM normalize_orders o JOIN clean_customers c ON c.cust_id = o.cust_id
        WHERE o.order_ts < CAST(c.created_at AS TIMESTAMP))
UNION ALL
SELECT 'orders', 'no_rate', (SELECT count(*) FROM clean_order_lines WHERE rate_to_usd IS NULL)
