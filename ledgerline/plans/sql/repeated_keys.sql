SELECT 'customer_snapshots' AS entity, cust_id AS key_value, count(*) AS rows
FROM customer_snapshots WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1
UNION ALL
SELECT 'product_catalog', prod_id, count(*) FROM product_catalog WHERE prod_id IS NOT NULL GROUP BY prod_id HAVING count(*) > 1
UNION ALL
SELECT 'category_tree', cat_id, count(*) FROM category_tree WHERE cat_id IS NOT NULL GROUP BY cat_id HAVING count(*) > 1
