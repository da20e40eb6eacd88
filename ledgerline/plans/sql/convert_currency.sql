-- uses: normalize_orders, clean_categories, clean_products, clean_rates
WITH priced AS (
    SELECT o.order_id, o.prod_id, o.order_date, o.quantity, p.currency, p.price
    FROM normalize_orders o
    LEFT JOIN clean_products p ON o.prod_id = p.prod_id
), rated AS (
    SELECT l.*, r.rate_to_usd
    FROM priced l
    ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL) r
        ON l.currency = r.currency AND l.order_date >= r.rate_date
)
SELECT order_id, prod_id, order_date, quantity, currency, price, rate_to_usd,
       round_even(price * rate_to_usd * 10000, 0) / 10000 AS unit_price_usd,
       round_even(round_even(price * rate_to_usd * 10000, 0) / 10000 * quantity * 10000, 0) / 10000 AS revenue_usd
FROM rated
