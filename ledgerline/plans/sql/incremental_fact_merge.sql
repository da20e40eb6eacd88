-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders, clean_order_lines, standardized_deliveries
WITH winners AS (
    SELECT order_id, cust_id, order_ts, order_date, prod_id, quantity, status
    FROM standardized_deliveries
    WHERE order_id IS NOT NULL AND prod_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, prod_id
        ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 status DESC NULLS LAST, cust_id DESC NULLS LAST, order_ts DESC NULLS LAST) = 1
), rules AS (
    SELECT w.*,
           w.prod_id NOT IN (SELECT prod_id FROM product_catalog WHERE prod_id IS NOT NULL) AS r_prod,
           w.cust_id IS NOT NULL AND w.cust_id NOT IN (SELECT cust_id FROM clean_customers) AS r_cust,
           w.quantity IS NULL OR w.quantity <= 0 OR w.quantity % 1 <> 0 AS r_qty,
           w.cust_id IS NULL AS r_missing
    FROM winners w
), flagged AS (
    SELECT order_id, cust_id, order_ts, order_date, prod_id, quantity, status,
           (r_prod OR r_cust OR r_qty OR r_missing) AS is_faulty,
           CASE WHEN r_prod THEN 'prod_id not in product table'
                WHEN r_cust THEN 'cust_id not in customer table'
                WHEN r_qty THEN 'non-integer or zero quantity'
                WHEN r_missing THEN 'missing cust_id' END AS fault_reason,
           NOT (r_prod OR r_cust OR r_qty OR r_missing) AND coalesce(status IN ('paid', 'shipped'), false) AS is_valid_sale
    FROM rules
), priced AS (
    SELECT f.*, p.currency, p.price FROM flagged f LEFT JOIN clean_products p ON f.prod_id = p.prod_id
), rated AS (
    SELECT l.*, r.rate_to_usd
    FROM priced l
    ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL) r
        ON l.currency = r.currency AND l.order_date >= r.rate_date
)
SELECT * FROM clean_order_lines b
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.order_id = b.order_id AND w.prod_id = b.prod_id)
UNION ALL
SELECT order_id, cust_id, prod_id, order_ts, order_date, status, quantity, currency, price, rate_to_usd,
       round_even(price * rate_to_usd * 10000, 0) / 10000 AS unit_price_usd,
       round_even(round_even(price * rate_to_usd * 10000, 0) / 10000 * quantity * 10000, 0) / 10000 AS revenue_usd,
       is_faulty, fault_reason, is_valid_sale
FROM rated
