-- Typed and validated loan lines and the latest valid line per loan (DuckDB); a shared first step.
typed_loans AS (
    SELECT lower(trim(loan_id)) AS loan_id,
           CASE WHEN regexp_full_match(trim(origination_date), '\d{4}-\d{1,2}-\d{1,2}')
                THEN CAST(try_strptime(trim(origination_date), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(origination_date), '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(trim(origination_date), '%m/%d/%Y') AS DATE) END AS origination_date,
           upper(trim(currency)) AS currency,
           trim(customer_location) AS customer_location,
           trim(status) AS status,
           trim(borrower_details.personal_info.first_name) AS first_name,
           trim(borrower_details.personal_info.last_name) AS last_name,
           trim(borrower_details.personal_info.psn) AS psn,
           CASE WHEN regexp_full_match(trim(borrower_details.personal_info.dob), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(trim(borrower_details.personal_info.dob), '%Y-%m-%d') AS DATE) END AS dob,
           regexp_replace(lower(trim(borrower_details.contact.email)), '\+[^@]*@', '@', 'g') AS email,
           trim(borrower_details.contact.phone) AS phone,
           trim(loan_terms.product_type) AS product_type,
           TRY_CAST(loan_terms.principal_amount::VARCHAR AS DECIMAL(18,2)) AS principal_amount,
           loan_terms.apr_pct AS apr_pct,
           TRY_CAST(loan_terms.term_months AS INTEGER) AS term_months,
           TRY_CAST(loan_terms.monthly_emi::VARCHAR AS DECIMAL(18,2)) AS supplied_emi,
           TRY_CAST(risk_profile.internal_credit_score AS INTEGER) AS internal_credit_score,
           trim(risk_profile.risk_tier) AS risk_tier,
           TRY_CAST(risk_profile.decision_latency_ms AS INTEGER) AS decision_latency_ms,
           trim(risk_profile.liveness_check_status) AS liveness_check_status,
           trim(device_metadata.device_os) AS device_os,
           trim(device_metadata.app_version) AS app_version,
           trim(device_metadata.ip_address) AS ip_address,
           device_metadata.gps_coordinates.lat AS gps_lat,
           device_metadata.gps_coordinates.lon AS gps_lon,
           trim(funding_status.disbursement_method) AS disbursement_method,
           trim(funding_status.destination_bank) AS destination_bank,
           extract_file,
           loan_id AS raw_loan_id, origination_date AS raw_origination_date, currency AS raw_currency,
           customer_location AS raw_customer_location, status AS raw_status,
           borrower_details.personal_info.psn AS raw_psn, borrower_details.contact.email AS raw_email,
           device_metadata.gps_coordinates AS raw_gps,
           risk_profile.liveness_check_status AS raw_liveness
    FROM loan_extracts
), valid_loans AS (
    SELECT t.*,
           coalesce(supplied_emi, CASE WHEN term_months > 0 THEN
               (floor((2 * CAST(principal_amount * 100 AS HUGEINT)
                         * (CAST(10000000000 AS HUGEINT) + CAST(round(apr_pct::VARCHAR::DECIMAL(38,12) * 100000000) AS HUGEINT))
                       + CAST(10000000000 AS HUGEINT) * term_months)
                      / (2 * CAST(10000000000 AS HUGEINT) * term_months)) / 100)::DECIMAL(18,2) END) AS monthly_emi
    FROM typed_loans t
    WHERE loan_id IS NOT NULL AND loan_id <> '' AND origination_date IS NOT NULL
      AND currency IN (SELECT currency FROM currency_lookup)
      AND principal_amount IS NOT NULL AND term_months IS NOT NULL
), loans AS (
    SELECT loan_id, origination_date, currency, customer_location, status, first_name, last_name, psn, dob, email,
           phone, product_type, principal_amount, apr_pct, term_months, monthly_emi, internal_credit_score,
           risk_tier, decision_latency_ms, liveness_check_status, device_os, app_version, ip_address, gps_lat,
           gps_lon, disbursement_method, destination_bank, extract_file
    FROM (SELECT *, row_number() OVER (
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
                       destination_bank DESC NULLS LAST) AS rn
          FROM valid_loans)
    WHERE rn = 1
)
