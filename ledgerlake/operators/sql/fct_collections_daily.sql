-- Daily settled collections per currency with USD totals at the as-of rate (DuckDB).
WITH {payment_checks}, quotes AS (
    SELECT e.key AS currency, time_last_update_unix AS t, e.value AS rate,
           DATE '1970-01-01' + CAST(floor(time_last_update_unix / 86400) AS INTEGER) AS rate_date
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL AND base_code = 'USD'
), daily AS (
    SELECT currency, rate_date, rate AS usd_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY t, rate) AS rn FROM quotes)
    WHERE rn = 1
), adjusted AS (
    SELECT p.*, CASE WHEN d.usd_rate <> 0
                     THEN round((p.amount::DOUBLE / d.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS amount_usd
    FROM silver p ASOF LEFT JOIN daily d ON p.currency = d.currency AND p.payment_date >= d.rate_date
)
SELECT payment_date, currency, count(*) AS payment_count, count(DISTINCT loan_reference_id) AS loan_count,
       sum(amount)::DECIMAL(18,2) AS amount_local, sum(amount_usd)::DECIMAL(18,2) AS amount_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted_count
FROM adjusted WHERE status = 'SETTLED'
GROUP BY ALL
