-- Scheduled instalments against settled collections per month and currency, up to 2025-12 (DuckDB).
WITH {loan_checks}, {payment_checks}, schedule AS (
    SELECT loan_id, CAST(origination_date + to_months(n) AS DATE) AS due_date, monthly_emi AS amount_due, currency
    FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM loans WHERE term_months >= 1)
), due AS (
    SELECT strftime(due_date, '%Y-%m') AS due_month, currency, count(DISTINCT loan_id) AS loans_due,
           sum(amount_due)::DECIMAL(18,2) AS amount_due
    FROM schedule WHERE date_trunc('month', due_date) <= DATE '2025-12-01' GROUP BY ALL
), collected AS (
    SELECT strftime(p.payment_date, '%Y-%m') AS due_month, l.currency, sum(p.amount)::DECIMAL(18,2) AS collected
    FROM silver p JOIN loans l ON l.loan_id = p.loan_reference_id
    WHERE p.status = 'SETTLED' AND p.currency = l.currency GROUP BY ALL
)
SELECT d.due_month, d.currency, d.loans_due, d.amount_due, coalesce(c.collected, 0)::DECIMAL(18,2) AS collected,
       CASE WHEN d.amount_due <> 0 THEN coalesce(c.collected, 0)::DOUBLE / d.amount_due::DOUBLE END AS efficiency
FROM due d LEFT JOIN collected c USING (due_month, currency)
