-- Daily settlement outcomes per channel and currency (DuckDB).
WITH {payment_checks}, {fx_daily}, adjusted AS (
    SELECT p.*, CASE WHEN d.usd_rate <> 0
                     THEN round((p.amount::DOUBLE / d.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS amount_usd
    FROM silver p ASOF LEFT JOIN usd_daily d ON p.currency = d.currency AND p.payment_date >= d.rate_date
)
SELECT payment_date, payment_channel, currency, count(*) AS total_count,
       count(*) FILTER (WHERE status = 'SETTLED') AS settled_count,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_count,
       count(*) FILTER (WHERE status = 'PENDING') AS pending_count,
       coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0)::DECIMAL(18,2) AS settled_amount,
       coalesce(sum(amount) FILTER (WHERE status = 'FAILED'), 0)::DECIMAL(18,2) AS failed_amount,
       coalesce(sum(amount) FILTER (WHERE status = 'PENDING'), 0)::DECIMAL(18,2) AS pending_amount,
       (sum(amount_usd) FILTER (WHERE status = 'SETTLED'))::DECIMAL(18,2) AS settled_amount_usd,
       (count(*) FILTER (WHERE status = 'SETTLED'))::DOUBLE / count(*) AS settled_share
FROM adjusted GROUP BY ALL
