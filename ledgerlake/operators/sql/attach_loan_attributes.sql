-- Each payment with its loan's attributes; payments of unknown loans kept and flagged (DuckDB).
WITH {loan_checks}, {payment_checks}
SELECT p.transaction_id, p.loan_reference_id, p.payment_date, p.amount, p.currency, p.status, p.payment_channel,
       l.currency AS loan_currency, l.customer_location AS loan_location, l.monthly_emi, l.product_type,
       l.loan_id IS NULL AS is_orphan, CASE WHEN l.loan_id IS NOT NULL THEN p.currency = l.currency END AS currency_matches
FROM silver p LEFT JOIN loans l ON l.loan_id = p.loan_reference_id
