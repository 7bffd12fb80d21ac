-- Daily USD rate per lookup currency and day up to 2025-12-31, carried forward over gaps (DuckDB).
WITH {fx_daily}, spans AS (
    SELECT d.currency, min(d.rate_date) AS first_date FROM usd_daily d
    WHERE d.currency IN (SELECT currency FROM currency_lookup) GROUP BY d.currency
), days AS (
    SELECT currency, CAST(unnest(generate_series(first_date, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM spans WHERE first_date <= DATE '2025-12-31'
)
SELECT d.currency, d.calendar_date, r.rate_date, r.usd_rate, (d.calendar_date - r.rate_date)::INTEGER AS days_stale
FROM days d ASOF LEFT JOIN usd_daily r ON d.currency = r.currency AND d.calendar_date >= r.rate_date
