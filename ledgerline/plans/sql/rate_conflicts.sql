WITH q AS (
    SELECT pos, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS rate_date,
           upper(regexp_replace(currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS currency, conversion
    FROM currency_quotes
    WHERE date IS NOT NULL
)
SELECT rate_date, currency, count(*) AS quotes, count(DISTINCT conversion) AS distinct_rates,
       (array_agg(conversion ORDER BY pos))[1] AS kept_rate,
       min(conversion) AS min_rate, max(conversion) AS max_rate
FROM q
GROUP BY rate_date, currency
HAVING count(*) > 1
