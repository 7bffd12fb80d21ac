-- Settled payments allocated to instalments oldest first, with lateness, on 2025-12-31 (DuckDB).
WITH {loan_checks}, {payment_checks}, sched AS (
    SELECT loan_id, n::INTEGER AS instalment_no, CAST(origination_date + to_months(n) AS DATE) AS due_date,
           monthly_emi AS amount_due
    FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM loans WHERE term_months >= 1)
), pays AS (
    SELECT p.loan_reference_id AS loan_id, p.payment_date, p.transaction_id, p.amount
    FROM silver p JOIN loans l ON l.loan_id = p.loan_reference_id AND p.currency = l.currency
    WHERE p.status = 'SETTLED' AND p.payment_date <= DATE '2025-12-31'
), running AS (
    SELECT *, sum(amount) OVER (PARTITION BY loan_id ORDER BY payment_date, transaction_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM pays
), totals AS (SELECT loan_id, sum(amount) AS total FROM pays GROUP BY loan_id
), filled AS (
    SELECT s.*, least(greatest(coalesce(t.total, 0) - (s.instalment_no - 1) * s.amount_due, 0), s.amount_due)
               ::DECIMAL(18,2) AS paid_amount,
           (SELECT min(r.payment_date) FROM running r
             WHERE r.loan_id = s.loan_id AND s.amount_due > 0 AND r.cum >= s.instalment_no * s.amount_due)
               AS fully_paid_date
    FROM sched s LEFT JOIN totals t USING (loan_id)
)
SELECT loan_id, instalment_no, due_date, amount_due, paid_amount, fully_paid_date,
       greatest(0, coalesce(fully_paid_date, DATE '2025-12-31') - due_date)::INTEGER AS days_late,
       CASE WHEN paid_amount >= amount_due THEN 'paid' WHEN paid_amount > 0 THEN 'partial' ELSE 'unpaid' END AS status
FROM filled
