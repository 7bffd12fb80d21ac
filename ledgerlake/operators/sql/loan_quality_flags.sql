-- Data-quality flags of the delivered line each silver loan came from (DuckDB).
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
                       destination_bank DESC NULLS LAST, raw_loan_id DESC NULLS LAST,
                       raw_origination_date DESC NULLS LAST, raw_currency DESC NULLS LAST,
                       raw_customer_location DESC NULLS LAST, raw_status DESC NULLS LAST) AS rn
          FROM valid_loans)
    WHERE rn = 1
), flags AS (
    SELECT loan_id,
           raw_psn IS NULL OR trim(raw_psn) = '' AS missing_psn,
           raw_gps IS NULL OR raw_gps.lat IS NULL OR raw_gps.lon IS NULL AS missing_gps,
           NOT coalesce(regexp_full_match(raw_origination_date, '\d{4}-\d{2}-\d{2}'), true) AS non_iso_date,
           coalesce(upper(trim(raw_liveness)) = 'MANUAL_REVIEW', false) AS manual_review,
           coalesce(contains(split_part(raw_email, '@', 1), '+'), false) AS tagged_email
    FROM winners
)
SELECT *, (missing_psn::INTEGER + missing_gps::INTEGER + non_iso_date::INTEGER + manual_review::INTEGER
           + tagged_email::INTEGER)::INTEGER AS flag_count
FROM flags
