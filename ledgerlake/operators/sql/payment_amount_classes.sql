-- Each payment against its loan's instalment: class and ratio (DuckDB).
WITH {loan_checks}, {payment_checks}
SELECT p.transaction_id, p.loan_reference_id, p.status, p.amount, l.monthly_emi,
       CASE WHEN l.loan_id IS NOT NULL AND p.currency = l.currency AND l.monthly_emi <> 0
            THEN round(p.amount::DECIMAL(38,10) / l.monthly_emi, 4)::DECIMAL(18,4) END AS ratio,
       CASE WHEN l.loan_id IS NULL THEN 'orphan' WHEN p.currency <> l.currency THEN 'currency_mismatch'
            WHEN l.monthly_emi IS NULL OR l.monthly_emi = 0 THEN 'no_instalment'
            WHEN p.amount < l.monthly_emi THEN 'under' WHEN p.amount = l.monthly_emi THEN 'exact' ELSE 'over' END
           AS amount_class
FROM silver p LEFT JOIN loans l ON l.loan_id = p.loan_reference_id
