-- Rows of the newest loan extract (DuckDB).
SELECT * FROM loan_extracts WHERE extract_file = (SELECT max(extract_file) FROM loan_extracts)
