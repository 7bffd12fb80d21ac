-- Loan state on 2025-12-31 over the loan and payment steps (DuckDB); a shared step.
paid_by_loan AS (
    SELECT loan_reference_id AS loan_id, currency, sum(amount) AS paid, count(*) AS settled_count,
           max(payment_date) AS last_payment_date
    FROM silver WHERE status = 'SETTLED' AND payment_date <= DATE '2025-12-31' GROUP BY ALL
), state_base AS (
    SELECT l.loan_id, l.origination_date, l.currency, (l.monthly_emi * l.term_months)::DECIMAL(18,2) AS total_due,
           coalesce(p.paid, 0)::DECIMAL(18,2) AS paid, l.monthly_emi, coalesce(p.settled_count, 0) AS settled_count,
           p.last_payment_date
    FROM loans l LEFT JOIN paid_by_loan p ON p.loan_id = l.loan_id AND p.currency = l.currency
    WHERE l.origination_date <= DATE '2025-12-31'
), state_steps AS (
    SELECT *, CASE WHEN monthly_emi <> 0
                   THEN (CAST(paid * 100 AS HUGEINT) // CAST(monthly_emi * 100 AS HUGEINT))::INTEGER END
               AS paid_instalments,
           paid >= total_due AS paid_off
    FROM state_base
), state_dated AS (
    SELECT *, CASE WHEN NOT coalesce(paid_off, false)
                   THEN CAST(origination_date + to_months(paid_instalments + 1) AS DATE) END AS next_due_date
    FROM state_steps
), state AS (
    SELECT loan_id, DATE '2025-12-31' AS as_of, origination_date, currency, total_due, paid,
           greatest(total_due - paid, 0)::DECIMAL(18,2) AS balance, paid_instalments, next_due_date,
           coalesce(greatest(0, DATE '2025-12-31' - next_due_date), 0)::INTEGER AS days_past_due,
           CASE WHEN coalesce(paid_off, false) THEN 'Paid Off'
                WHEN coalesce(greatest(0, DATE '2025-12-31' - next_due_date), 0) >= 90 THEN 'Default'
                ELSE 'Active' END AS state,
           settled_count, last_payment_date
    FROM state_dated
)
