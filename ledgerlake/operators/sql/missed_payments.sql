-- Due loans on 2025-12-31 with no settled payment in the seven days ending that day (DuckDB).
WITH {loan_checks}, {payment_checks}, settled AS (
    SELECT loan_reference_id, max(payment_date) AS last_settled_date,
           count(*) FILTER (WHERE payment_date >= DATE '2025-12-25') AS recent
    FROM silver WHERE status = 'SETTLED' AND payment_date <= DATE '2025-12-31' GROUP BY loan_reference_id
)
SELECT l.loan_id, day(l.origination_date)::INTEGER AS due_day, l.monthly_emi, l.currency, s.last_settled_date,
       (DATE '2025-12-31' - s.last_settled_date)::INTEGER AS days_since_settled
FROM loans l LEFT JOIN settled s ON s.loan_reference_id = l.loan_id
WHERE l.origination_date <= DATE '2025-12-31'
  AND (abs(31 - day(l.origination_date)) <= 3 OR abs(31 - day(l.origination_date)) >= 27)
  AND DATE '2025-12-31' - l.origination_date > 25
  AND coalesce(s.recent, 0) = 0
