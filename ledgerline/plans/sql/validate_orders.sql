-- uses: clean_customers, normalize_orders
WITH f AS (
    SELECT o.*,
           o.prod_id IS NULL OR o.prod_id NOT IN (SELECT prod_id FROM product_catalog WHERE prod_id IS NOT NULL) AS r_prod,
           o.cust_id IS NOT NULL AND o.cust_id NOT IN (SELECT cust_id FROM clean_customers) AS r_cust,
           o.quantity IS NULL OR o.quantity <= 0 OR o.quantity % 1 <> 0 AS r_qty,
           o.cust_id IS NULL AS r_missing
    FROM normalize_orders o
)
SELECT order_id, cust_id, order_ts, order_date, prod_id, quantity, status,
       (r_prod OR r_cust OR r_qty OR r_missing) AS is_faulty,
       CASE WHEN r_prod THEN 'prod_id not in product table'
            WHEN r_cust THEN 'cust_id not in customer table'
            WHEN r_qty THEN 'non-integer or zero quantity'
            WHEN r_missing THEN 'missing cust_id' END AS fault_reason,
       NOT (r_prod OR r_cust OR r_qty OR r_missing) AND coalesce(status IN ('paid', 'shipped'), false) AS is_valid_sale
FROM f
