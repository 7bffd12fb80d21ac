-- Versions of each loan's contact details across extract re-deliveries (DuckDB).
WITH {loan_checks}, contacts AS (
    SELECT DISTINCT loan_id, extract_file, email, phone FROM valid_loans
), marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR NOT (email IS NOT DISTINCT FROM lag(email) OVER w AND phone IS NOT DISTINCT FROM lag(phone) OVER w)
               AS changed
    FROM contacts
    WINDOW w AS (PARTITION BY loan_id ORDER BY extract_file NULLS FIRST, email NULLS FIRST, phone NULLS FIRST)
), starts AS (SELECT * FROM marked WHERE changed)
SELECT loan_id, (row_number() OVER w)::INTEGER AS version, email, phone, extract_file AS valid_from_file,
       lead(extract_file) OVER w AS valid_to_file, lead(extract_file) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY loan_id ORDER BY extract_file NULLS FIRST, email NULLS FIRST, phone NULLS FIRST)
