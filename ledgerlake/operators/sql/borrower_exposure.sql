-- Per borrower on 2025-12-31: loans, open and defaulted loans, outstanding balance in USD (DuckDB).
WITH {loan_checks}, {payment_checks}, {loan_state_steps}, {fx_daily}, latest AS (
    SELECT currency, arg_max(usd_rate, rate_date) AS usd_rate FROM usd_daily
    WHERE rate_date <= DATE '2025-12-31' GROUP BY currency
), keyed AS (
    SELECT s.*, sha256(lower(trim(regexp_replace(coalesce(l.first_name, ''), '\s+', ' ', 'g'))) || '|'
                       || lower(trim(regexp_replace(coalesce(l.last_name, ''), '\s+', ' ', 'g'))) || '|'
                       || coalesce(strftime(l.dob, '%Y-%m-%d'), '')) AS borrower_key,
           CASE WHEN r.usd_rate <> 0
                THEN round((s.balance::DOUBLE / r.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS usd
    FROM state s JOIN loans l USING (loan_id) LEFT JOIN latest r ON r.currency = s.currency
)
SELECT borrower_key, count(*) AS total_loans, count(*) FILTER (WHERE state <> 'Paid Off') AS open_loans,
       count(*) FILTER (WHERE state = 'Default') AS defaulted_loans,
       coalesce(sum(usd), 0)::DECIMAL(18,2) AS outstanding_usd,
       count(*) FILTER (WHERE state <> 'Paid Off' AND usd IS NULL) AS unconverted_loans,
       list_sort(list_distinct(list(currency))) AS currencies
FROM keyed GROUP BY borrower_key
