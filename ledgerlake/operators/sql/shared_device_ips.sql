-- IP addresses used by loans of at least five distinct borrowers (DuckDB).
WITH {loan_checks}, keyed AS (
    SELECT trim(ip_address) AS ip, origination_date, liveness_check_status,
           sha256(lower(trim(regexp_replace(coalesce(first_name, ''), '\s+', ' ', 'g'))) || '|'
                  || lower(trim(regexp_replace(coalesce(last_name, ''), '\s+', ' ', 'g'))) || '|'
                  || coalesce(strftime(dob, '%Y-%m-%d'), '')) AS bk
    FROM loans WHERE trim(ip_address) IS NOT NULL AND trim(ip_address) <> ''
)
SELECT ip AS ip_address, count(*) AS loan_count, count(DISTINCT bk) AS borrower_count,
       min(origination_date) AS first_origination, max(origination_date) AS last_origination,
       count(*) FILTER (WHERE liveness_check_status = 'MANUAL_REVIEW') AS manual_review_count
FROM keyed GROUP BY ip HAVING count(DISTINCT bk) >= 5
