WITH t AS (
    SELECT regexp_replace(order_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS oid,
           cust_id,
           strptime(order_time, '%m/%d/%Y %H:%M') AS order_ts,
           prod_id, quantity,
           lower(regexp_replace(status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS status
    FROM order_feed
)
SELECT DISTINCT
       CASE WHEN regexp_full_match(oid, 'A-[0-9]+')
            THEN 'A-' || printf('%03d', CAST(substr(oid, 3) AS BIGINT))
            ELSE oid END AS order_id,
       cust_id,
       order_ts,
       CAST(order_ts AS DATE) AS order_date,
       prod_id, quantity, status
FROM t
