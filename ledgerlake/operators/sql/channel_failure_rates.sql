-- Attempts, failures and failures recovered within seven days, per channel and month (DuckDB).
WITH {payment_checks}, flagged AS (
    SELECT f.*, EXISTS (SELECT 1 FROM silver s WHERE s.loan_reference_id = f.loan_reference_id
                        AND s.status = 'SETTLED' AND s.payment_date > f.payment_date
                        AND s.payment_date <= f.payment_date + 7) AS recovered
    FROM silver f
)
SELECT payment_channel, strftime(payment_date, '%Y-%m') AS year_month, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       (count(*) FILTER (WHERE status = 'FAILED'))::DOUBLE / count(*) AS failure_rate,
       count(*) FILTER (WHERE status = 'FAILED' AND recovered) AS recovered,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0
            THEN (count(*) FILTER (WHERE status = 'FAILED' AND recovered))::DOUBLE
                 / count(*) FILTER (WHERE status = 'FAILED') END AS recovery_rate
FROM flagged GROUP BY ALL
