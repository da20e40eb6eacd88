-- uses: normalize_orders, standardized_deliveries
WITH d AS (
    SELECT order_id, cust_id, order_ts, order_date, prod_id, quantity, status, min(delivery_id) AS first_delivery_id
    FROM standardized_deliveries
    GROUP BY order_id, cust_id, order_ts, order_date, prod_id, quantity, status
)
SELECT * FROM d
WHERE NOT EXISTS (
    SELECT 1 FROM normalize_orders n
    WHERE n.order_id IS NOT DISTINCT FROM d.order_id AND n.cust_id IS NOT DISTINCT FROM d.cust_id
      AND n.order_ts IS NOT DISTINCT FROM d.order_ts AND n.order_date IS NOT DISTINCT FROM d.order_date
      AND n.prod_id IS NOT DISTINCT FROM d.prod_id AND n.quantity IS NOT DISTINCT FROM d.quantity
      AND n.status IS NOT DISTINCT FROM d.status
)
