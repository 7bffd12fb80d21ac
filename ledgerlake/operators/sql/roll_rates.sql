-- Month-to-month transitions between delinquency buckets (DuckDB).
WITH {loan_checks}, {payment_checks}, {snapshot_steps}, buckets AS (
    SELECT loan_id, snapshot_date,
           CASE WHEN state = 'Paid Off' THEN 'paid_off' WHEN dpd = 0 THEN 'current' WHEN dpd <= 30 THEN '1-30'
                WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS b
    FROM snapshot_states
), moves AS (
    SELECT snapshot_date AS month_end, lag(b) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS from_bucket,
           b AS to_bucket
    FROM buckets
), counts AS (
    SELECT month_end, from_bucket, to_bucket, count(*) AS loan_count FROM moves
    WHERE from_bucket IS NOT NULL GROUP BY ALL
)
SELECT *, loan_count::DOUBLE / sum(loan_count) OVER (PARTITION BY month_end, from_bucket) AS share FROM counts
