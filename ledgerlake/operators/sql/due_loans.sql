-- Due or off-cycle pool of every loan originated by 2025-12-31 (DuckDB).
WITH {loan_checks}
SELECT loan_id, origination_date, day(origination_date)::INTEGER AS due_day,
       (DATE '2025-12-31' - origination_date)::INTEGER AS age_days,
       abs(31 - day(origination_date))::INTEGER AS day_diff,
       CASE WHEN (abs(31 - day(origination_date)) <= 3 OR abs(31 - day(origination_date)) >= 27)
                 AND DATE '2025-12-31' - origination_date > 25 THEN 'due' ELSE 'off_cycle' END AS pool,
       monthly_emi, currency, coalesce(customer_location, 'Philippines') AS customer_location
FROM loans WHERE origination_date <= DATE '2025-12-31'
