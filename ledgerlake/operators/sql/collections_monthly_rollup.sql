-- Monthly settled collections rolled up by region and currency (DuckDB).
WITH {payment_checks}, {fx_daily}, {adjusted_steps}, daily AS (
    SELECT payment_date, currency, count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS amount_local,
           sum(amount_usd)::DECIMAL(18,2) AS amount_usd
    FROM adjusted WHERE status = 'SETTLED' GROUP BY ALL
), rows AS (
    SELECT strftime(d.payment_date, '%Y-%m') AS year_month, c.region, d.currency, d.payment_count, d.amount_local,
           d.amount_usd
    FROM daily d LEFT JOIN currency_lookup c ON c.currency = d.currency
)
SELECT year_month, region, currency,
       CASE grouping(year_month, region, currency) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS grouping_level,
       sum(payment_count)::BIGINT AS payment_count,
       CASE WHEN grouping(year_month, region, currency) = 0 THEN sum(amount_local)::DECIMAL(18,2) END AS amount_local,
       sum(amount_usd)::DECIMAL(18,2) AS amount_usd
FROM rows GROUP BY ROLLUP (year_month, region, currency)
