-- Cumulative USD collections over USD principal by origination month and months on book (DuckDB).
WITH {loan_checks}, {payment_checks}, {fx_daily}, {new_loans_steps}, {adjusted_steps}, v AS (
    SELECT loan_id, currency, principal_usd, date_trunc('month', origination_date) AS vintage
    FROM new_loans WHERE principal_usd IS NOT NULL
), vintages AS (
    SELECT vintage, count(*) AS loan_count, sum(principal_usd)::DECIMAL(18,2) AS principal_usd FROM v
    WHERE vintage <= DATE '2025-12-01' GROUP BY vintage
), grid AS (
    SELECT vintage, loan_count, principal_usd,
           unnest(generate_series(0, date_diff('month', vintage, DATE '2025-12-01')))::INTEGER AS months_on_book
    FROM vintages
), pays AS (
    SELECT v.vintage, greatest(0, date_diff('month', v.vintage, date_trunc('month', a.payment_date)))::INTEGER AS k,
           a.amount_usd
    FROM adjusted a JOIN v ON v.loan_id = a.loan_reference_id AND v.currency = a.currency
    WHERE a.status = 'SETTLED' AND a.amount_usd IS NOT NULL AND a.payment_date <= DATE '2025-12-31'
)
SELECT strftime(g.vintage, '%Y-%m') AS vintage_month, g.months_on_book, g.loan_count, g.principal_usd,
       coalesce((SELECT sum(p.amount_usd) FROM pays p WHERE p.vintage = g.vintage AND p.k <= g.months_on_book), 0)
           ::DECIMAL(18,2) AS cumulative_collected_usd,
       coalesce((SELECT sum(p.amount_usd) FROM pays p WHERE p.vintage = g.vintage AND p.k <= g.months_on_book), 0)
           ::DOUBLE / g.principal_usd::DOUBLE AS collected_ratio
FROM grid g
