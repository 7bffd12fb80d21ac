-- Violations of the declared tests on silver loans, silver payments and gold daily rates (DuckDB).
WITH {loan_checks}, {payment_checks}, gold AS (
    WITH q AS (
        SELECT base_code AS source_currency, time_last_update_unix AS t, e.key AS target_currency, e.value AS rate
        FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
        WHERE e.value IS NOT NULL AND time_last_update_unix IS NOT NULL
    )
    SELECT DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS exchange_date, source_currency, target_currency,
           min(rate) AS exchange_rate
    FROM q GROUP BY ALL
), rows AS (
    SELECT 'loans_silver' AS table_name, 'not_null' AS rule, 'loan_id' AS column_name,
           count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM loans
    UNION ALL SELECT 'loans_silver', 'not_null', 'origination_date', count(*) FILTER (WHERE origination_date IS NULL) FROM loans
    UNION ALL SELECT 'loans_silver', 'not_null', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM loans
    UNION ALL SELECT 'loans_silver', 'not_null', 'principal_amount', count(*) FILTER (WHERE principal_amount IS NULL) FROM loans
    UNION ALL SELECT 'loans_silver', 'not_null', 'monthly_emi', count(*) FILTER (WHERE monthly_emi IS NULL) FROM loans
    UNION ALL SELECT 'loans_silver', 'unique', 'loan_id', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1)
    UNION ALL SELECT 'loans_silver', 'accepted_values', 'status',
        count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Active')) FROM loans
    UNION ALL SELECT 'loans_silver', 'accepted_values', 'risk_tier',
        count(*) FILTER (WHERE risk_tier IS NOT NULL AND risk_tier NOT IN ('A+', 'A', 'B', 'C', 'Subprime')) FROM loans
    UNION ALL SELECT 'loans_silver', 'relationship', 'currency',
        count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN (SELECT currency FROM currency_lookup)) FROM loans
    UNION ALL SELECT 'payments_silver', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM silver
    UNION ALL SELECT 'payments_silver', 'not_null', 'loan_reference_id', count(*) FILTER (WHERE loan_reference_id IS NULL) FROM silver
    UNION ALL SELECT 'payments_silver', 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM silver
    UNION ALL SELECT 'payments_silver', 'not_null', 'payment_date', count(*) FILTER (WHERE payment_date IS NULL) FROM silver
    UNION ALL SELECT 'payments_silver', 'unique', 'transaction_id,loan_reference_id', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM silver WHERE transaction_id IS NOT NULL AND loan_reference_id IS NOT NULL
        GROUP BY transaction_id, loan_reference_id HAVING count(*) > 1)
    UNION ALL SELECT 'payments_silver', 'accepted_values', 'status',
        count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('SETTLED', 'FAILED', 'PENDING')) FROM silver
    UNION ALL SELECT 'payments_silver', 'relationship', 'loan_reference_id',
        count(*) FILTER (WHERE loan_reference_id IS NOT NULL AND loan_reference_id NOT IN (SELECT loan_id FROM loans)) FROM silver
    UNION ALL SELECT 'fx_gold_daily_rates', 'not_null', 'exchange_rate', count(*) FILTER (WHERE exchange_rate IS NULL) FROM gold
    UNION ALL SELECT 'fx_gold_daily_rates', 'unique', 'exchange_date,source_currency,target_currency', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM gold WHERE exchange_date IS NOT NULL AND source_currency IS NOT NULL
               AND target_currency IS NOT NULL GROUP BY exchange_date, source_currency, target_currency HAVING count(*) > 1)
)
SELECT table_name, rule, column_name, violations::BIGINT AS violations, violations = 0 AS passed FROM rows
