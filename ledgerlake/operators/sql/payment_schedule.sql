-- Monthly instalment schedule of every loan, due dates counted from origination (DuckDB).
WITH {loan_checks}
SELECT loan_id, n::INTEGER AS instalment_no, CAST(origination_date + to_months(n) AS DATE) AS due_date,
       monthly_emi AS amount_due, currency
FROM (SELECT *, unnest(generate_series(1, term_months)) AS n FROM loans WHERE term_months >= 1)
