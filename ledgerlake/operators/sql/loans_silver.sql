-- Flat, typed, cleaned loans: one row per loan, latest extract winning (DuckDB).
WITH {loan_checks}
SELECT * FROM loans
