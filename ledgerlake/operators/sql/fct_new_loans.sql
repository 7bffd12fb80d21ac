-- Fact of new loans with principal in local currency and USD (DuckDB).
WITH {loan_checks}, {fx_daily}, {new_loans_steps}
SELECT * FROM new_loans
