-- uses: clean_rates
WITH r AS (SELECT * FROM clean_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL),
days AS (
    SELECT currency, CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM r GROUP BY currency
)
SELECT d.currency, d.day, r.rate_date AS quote_date, r.rate_to_usd, r.rate_date = d.day AS is_quoted
FROM days d ASOF JOIN r ON d.currency = r.currency AND d.day >= r.rate_date
