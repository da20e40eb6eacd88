SELECT 'customer_snapshots' AS "table", count(*) AS rows FROM customer_snapshots
UNION ALL SELECT 'order_feed', count(*) FROM order_feed
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'category_tree', count(*) FROM category_tree
UNION ALL SELECT 'currency_quotes', count(*) FROM currency_quotes
UNION ALL SELECT 'order_deliveries', count(*) FROM order_deliveries
