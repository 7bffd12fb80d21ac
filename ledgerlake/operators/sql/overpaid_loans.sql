-- Loans whose settled payments exceed the total due on 2025-12-31 (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}
SELECT loan_id, currency, total_due, paid, (paid - total_due)::DECIMAL(18,2) AS excess, settled_count,
       last_payment_date
FROM state WHERE paid > total_due
