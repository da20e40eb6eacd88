-- First quote in feed order per (day, currency).
SELECT rate_date, currency, rate_to_usd
FROM (
    SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS rate_date,
           upper(regexp_replace(currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS currency,
           conversion AS rate_to_usd,
           pos
    FROM currency_quotes
)
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY pos) = 1
