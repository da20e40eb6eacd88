-- uses: clean_customers, normalize_orders
SELECT order_id, cust_id, prod_id, order_date, unknown_customer, unknown_product
FROM (
    SELECT o.*,
           o.cust_id IS NOT NULL AND o.cust_id NOT IN (SELECT cust_id FROM clean_customers) AS unknown_customer,
           o.prod_id IS NULL OR o.prod_id NOT IN (SELECT prod_id FROM product_catalog WHERE prod_id IS NOT NULL) AS unknown_product
    FROM normalize_orders o
)
WHERE unknown_customer OR unknown_product
