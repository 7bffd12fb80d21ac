-- Per loan: USD collections at payment-date rates against the origination rate (DuckDB).
WITH {loan_checks}, {payment_checks}, {fx_daily}, {new_loans_steps}, {adjusted_steps}, paid AS (
    SELECT loan_reference_id AS loan_id, currency, sum(amount) AS collected_local, sum(amount_usd) AS usd
    FROM adjusted WHERE status = 'SETTLED' AND amount_usd IS NOT NULL GROUP BY ALL
), rows AS (
    SELECT n.loan_id, n.currency, p.collected_local::DECIMAL(18,2) AS collected_local,
           p.usd::DECIMAL(18,2) AS collected_usd_actual,
           round((p.collected_local::DOUBLE / n.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2)
               AS collected_usd_at_origination
    FROM new_loans n JOIN paid p ON p.loan_id = n.loan_id AND p.currency = n.currency
    WHERE n.usd_rate IS NOT NULL AND n.usd_rate <> 0
)
SELECT *, (collected_usd_actual - collected_usd_at_origination)::DECIMAL(18,2) AS fx_effect_usd FROM rows
