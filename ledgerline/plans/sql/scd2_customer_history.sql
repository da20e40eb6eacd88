-- Several snapshots of one day: the one with the largest fields wins.
WITH s AS (
    SELECT cust_id, CAST(strptime(created_at, '%m/%d/%Y') AS DATE) AS valid_from,
           upper(regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS country,
           lower(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS region,
           lower(regexp_replace(type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS customer_type,
           zip,
           coalesce(lower(regexp_replace(active, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'y', false) AS is_active
    FROM customer_snapshots
    WHERE cust_id IS NOT NULL AND created_at IS NOT NULL
), v AS (
    SELECT * FROM s
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, valid_from
        ORDER BY country DESC NULLS LAST, region DESC NULLS LAST, customer_type DESC NULLS LAST,
                 zip DESC NULLS LAST, is_active DESC NULLS LAST) = 1
)
SELECT cust_id, valid_from, lead(valid_from) OVER (PARTITION BY cust_id ORDER BY valid_from) AS valid_to,
       country, region, customer_type, zip, is_active,
       lead(valid_from) OVER (PARTITION BY cust_id ORDER BY valid_from) IS NULL AS is_current
FROM v
