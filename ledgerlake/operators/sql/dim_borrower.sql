-- Borrower dimension keyed by a hash of normalised name and birth date (DuckDB).
WITH {loan_checks}, keyed AS (
    SELECT *, sha256(lower(trim(regexp_replace(coalesce(first_name, ''), '\s+', ' ', 'g'))) || '|'
                     || lower(trim(regexp_replace(coalesce(last_name, ''), '\s+', ' ', 'g'))) || '|'
                     || coalesce(strftime(dob, '%Y-%m-%d'), '')) AS borrower_key
    FROM loans
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY borrower_key ORDER BY origination_date DESC, loan_id DESC) AS rn,
           count(*) OVER (PARTITION BY borrower_key) AS loan_count,
           min(origination_date) OVER (PARTITION BY borrower_key) AS first_origination_date,
           max(origination_date) OVER (PARTITION BY borrower_key) AS last_origination_date
    FROM keyed
)
SELECT borrower_key, first_name, last_name, email, phone, psn, risk_tier, internal_credit_score, loan_count,
       first_origination_date, last_origination_date
FROM ranked WHERE rn = 1
