-- Per extract file: lines quarantined, kept or superseded (DuckDB).
WITH {loan_checks}, per_file AS (
    SELECT extract_file, count(*) AS raw_rows,
           count(*) FILTER (WHERE NOT coalesce(loan_id <> '' AND origination_date IS NOT NULL
                                               AND currency IN (SELECT currency FROM currency_lookup)
                                               AND principal_amount IS NOT NULL AND term_months IS NOT NULL, false))
               AS quarantined_rows
    FROM typed_loans GROUP BY extract_file
), distinct_loans AS (
    SELECT extract_file, count(DISTINCT loan_id) AS distinct_loans FROM valid_loans GROUP BY extract_file
), repeats AS (
    SELECT extract_file, sum(n - 1)::BIGINT AS exact_repeats FROM (
        SELECT extract_file, count(*) AS n FROM loan_extracts
        GROUP BY loan_id, origination_date, currency, customer_location, status, borrower_details, loan_terms,
                 risk_profile, device_metadata, funding_status, extract_file) GROUP BY extract_file
), kept AS (SELECT extract_file, count(*) AS kept_rows FROM loans GROUP BY extract_file)
SELECT f.extract_file, f.raw_rows, f.quarantined_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       f.raw_rows - f.quarantined_rows - coalesce(k.kept_rows, 0) AS superseded_rows,
       coalesce(r.exact_repeats, 0)::BIGINT AS exact_repeats, coalesce(d.distinct_loans, 0) AS distinct_loans
FROM per_file f LEFT JOIN kept k USING (extract_file) LEFT JOIN repeats r USING (extract_file)
LEFT JOIN distinct_loans d USING (extract_file)
