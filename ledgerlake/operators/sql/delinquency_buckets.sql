-- Days-past-due bucket of every loan on 2025-12-31 (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}
SELECT loan_id, as_of, currency, days_past_due, balance,
       CASE WHEN state = 'Paid Off' THEN 'paid_off' WHEN days_past_due = 0 THEN 'current'
            WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
            WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM state
