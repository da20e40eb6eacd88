-- Latest non-null value of each field per customer, ties settled by the larger value.
WITH s AS (
    SELECT cust_id,
           CAST(strptime(created_at, '%m/%d/%Y') AS DATE) AS created_at,
           country, region, type, zip, active
    FROM customer_snapshots
    WHERE cust_id IS NOT NULL
), latest AS (
    SELECT cust_id,
           max(created_at) AS created_at,
           arg_max(country, (created_at IS NULL, coalesce(created_at, DATE '0001-01-01'), country)) AS country,
           arg_max(region, (created_at IS NULL, coalesce(created_at, DATE '0001-01-01'), region)) AS region,
           arg_max(type, (created_at IS NULL, coalesce(created_at, DATE '0001-01-01'), type)) AS type,
           arg_max(zip, (created_at IS NULL, coalesce(created_at, DATE '0001-01-01'), zip)) AS zip,
           arg_max(active, (created_at IS NULL, coalesce(created_at, DATE '0001-01-01'), active)) AS active
    FROM s
    GROUP BY cust_id
)
SELECT cust_id,
       created_at,
       upper(regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS country,
       lower(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS region,
       lower(regexp_replace(type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS customer_type,
       zip,
       coalesce(lower(regexp_replace(active, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'y', false) AS is_active
FROM latest
