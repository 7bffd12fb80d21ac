-- Daily cross rates between every two loan currencies quoted that day (DuckDB).
WITH {fx_daily}, lookup_daily AS (
    SELECT * FROM usd_daily WHERE currency IN (SELECT currency FROM currency_lookup)
)
SELECT a.rate_date AS exchange_date, a.currency AS from_currency, b.currency AS to_currency,
       CASE WHEN a.usd_rate <> 0 THEN b.usd_rate / a.usd_rate END AS cross_rate
FROM lookup_daily a JOIN lookup_daily b ON a.rate_date = b.rate_date AND a.currency <> b.currency
