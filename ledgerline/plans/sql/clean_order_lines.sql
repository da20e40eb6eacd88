-- uses: clean_customers, normalize_orders, clean_categories, clean_products, clean_rates, validate_orders
WITH priced AS (
    SELECT v.*, p.currency, p.price
    FROM validate_orders v
    LEFT JOIN clean_products p ON v.prod_id = p.prod_id
), rated AS (
    SELECT l.*, r.rate_to_usd
    FROM priced l
    ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL) r
        ON l.currency = r.currency AND l.order_date >= r.rate_date
)
SELECT order_id, cust_id, prod_id, order_ts, order_date, status, quantity, currency, price, rate_to_usd,
       round_even(price * rate_to_usd * 10000, 0) / 10000 AS unit_price_usd,
       round_even(round_even(price * rate_to_usd * 10000, 0) / 10000 * quantity * 10000, 0) / 10000 AS revenue_usd,
       is_faulty, fault_reason, is_valid_sale
FROM rated
