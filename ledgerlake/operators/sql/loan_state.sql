-- Balance and state of every loan on 2025-12-31 from the settled payment ledger (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}
SELECT * EXCLUDE (settled_count, last_payment_date) FROM state
