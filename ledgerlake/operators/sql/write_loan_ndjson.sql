-- Extract files read back equal the extract lines as delivered (DuckDB).
SELECT * FROM loan_extracts
