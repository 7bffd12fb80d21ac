-- Outstanding balance and portfolio at risk per currency on 2025-12-31 (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}, {fx_daily}, open_loans AS (
    SELECT * FROM state WHERE state <> 'Paid Off'
), per_ccy AS (
    SELECT currency, count(*) AS loan_count, sum(balance)::DECIMAL(18,2) AS outstanding_local,
           coalesce(sum(balance) FILTER (WHERE days_past_due > 30), 0)::DECIMAL(18,2) AS par30_local,
           coalesce(sum(balance) FILTER (WHERE days_past_due > 90), 0)::DECIMAL(18,2) AS par90_local
    FROM open_loans GROUP BY currency
), latest AS (
    SELECT currency, arg_max(usd_rate, rate_date) AS usd_rate FROM usd_daily
    WHERE rate_date <= DATE '2025-12-31' GROUP BY currency
)
SELECT p.currency, loan_count, outstanding_local, par30_local, par90_local,
       CASE WHEN outstanding_local <> 0 THEN par30_local::DOUBLE / outstanding_local::DOUBLE END AS par30_ratio,
       CASE WHEN l.usd_rate <> 0
            THEN round((outstanding_local::DOUBLE / l.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END
           AS outstanding_usd
FROM per_ccy p LEFT JOIN latest l ON l.currency = p.currency
