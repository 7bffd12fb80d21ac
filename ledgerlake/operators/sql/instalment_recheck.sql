-- Supplied instalment of the delivered line each silver loan came from, against the flat-rate formula (DuckDB).
WITH {loan_checks}, winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY loan_id
              ORDER BY extract_file DESC, origination_date DESC NULLS LAST, currency DESC NULLS LAST,
                       customer_location DESC NULLS LAST, status DESC NULLS LAST, first_name DESC NULLS LAST,
                       last_name DESC NULLS LAST, psn DESC NULLS LAST, dob DESC NULLS LAST, email DESC NULLS LAST,
                       phone DESC NULLS LAST, product_type DESC NULLS LAST, principal_amount DESC NULLS LAST,
                       apr_pct DESC NULLS LAST, term_months DESC NULLS LAST, monthly_emi DESC NULLS LAST,
                       internal_credit_score DESC NULLS LAST, risk_tier DESC NULLS LAST,
                       decision_latency_ms DESC NULLS LAST, liveness_check_status DESC NULLS LAST,
                       device_os DESC NULLS LAST, app_version DESC NULLS LAST, ip_address DESC NULLS LAST,
                       gps_lat DESC NULLS LAST, gps_lon DESC NULLS LAST, disbursement_method DESC NULLS LAST,
                       destination_bank DESC NULLS LAST, supplied_emi DESC NULLS LAST) AS rn
          FROM valid_loans)
    WHERE rn = 1
), computed AS (
    SELECT loan_id, principal_amount, apr_pct, term_months, supplied_emi,
           CASE WHEN term_months > 0 THEN
               (floor((2 * CAST(principal_amount * 100 AS HUGEINT)
                         * (CAST(10000000000 AS HUGEINT)
                            + CAST(round(apr_pct::VARCHAR::DECIMAL(38,12) * 100000000) AS HUGEINT))
                       + CAST(10000000000 AS HUGEINT) * term_months)
                      / (2 * CAST(10000000000 AS HUGEINT) * term_months)) / 100)::DECIMAL(18,2) END AS computed_emi
    FROM winners
)
SELECT loan_id, principal_amount, apr_pct, term_months, supplied_emi, computed_emi,
       CASE WHEN supplied_emi IS NOT NULL AND computed_emi IS NOT NULL
            THEN (supplied_emi - computed_emi)::DECIMAL(18,2) END AS difference,
       CASE WHEN supplied_emi IS NULL OR computed_emi IS NULL THEN 'missing'
            WHEN supplied_emi = computed_emi THEN 'match' ELSE 'mismatch' END AS "check"
FROM computed
