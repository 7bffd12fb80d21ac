-- Nested extract lines as snake_case leaf columns (DuckDB).
SELECT loan_id, origination_date, currency, customer_location, status,
       borrower_details.personal_info.first_name AS borrower_details_personal_info_first_name,
       borrower_details.personal_info.last_name AS borrower_details_personal_info_last_name,
       borrower_details.personal_info.psn AS borrower_details_personal_info_psn,
       borrower_details.personal_info.dob AS borrower_details_personal_info_dob,
       borrower_details.contact.email AS borrower_details_contact_email,
       borrower_details.contact.phone AS borrower_details_contact_phone,
       loan_terms.product_type AS loan_terms_product_type, loan_terms.principal_amount AS loan_terms_principal_amount,
       loan_terms.apr_pct AS loan_terms_apr_pct, loan_terms.term_months AS loan_terms_term_months,
       loan_terms.monthly_emi AS loan_terms_monthly_emi,
       risk_profile.internal_credit_score AS risk_profile_internal_credit_score,
       risk_profile.risk_tier AS risk_profile_risk_tier, risk_profile.decision_latency_ms AS risk_profile_decision_latency_ms,
       risk_profile.liveness_check_status AS risk_profile_liveness_check_status,
       device_metadata.device_os AS device_metadata_device_os, device_metadata.app_version AS device_metadata_app_version,
       device_metadata.ip_address AS device_metadata_ip_address,
       device_metadata.gps_coordinates.lat AS device_metadata_gps_coordinates_lat,
       device_metadata.gps_coordinates.lon AS device_metadata_gps_coordinates_lon,
       funding_status.disbursement_method AS funding_status_disbursement_method,
       funding_status.destination_bank AS funding_status_destination_bank, extract_file
FROM loan_extracts
