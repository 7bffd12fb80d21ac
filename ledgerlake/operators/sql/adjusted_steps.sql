-- Payments restated in USD at the as-of daily rate (DuckDB); a shared step.
adjusted AS (
    SELECT p.*, d.rate_date, d.usd_rate,
           CASE WHEN d.usd_rate <> 0
                THEN round((p.amount::DOUBLE / d.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS amount_usd
    FROM silver p ASOF LEFT JOIN usd_daily d ON p.currency = d.currency AND p.payment_date >= d.rate_date
)
