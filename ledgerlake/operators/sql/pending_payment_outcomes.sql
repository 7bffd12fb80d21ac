-- Every payment ever reported PENDING, with whether and when a later drop resolved it (DuckDB).
WITH {payment_checks}, pending AS (
    SELECT transaction_id, loan_reference_id, min(source_file) AS first_pending_file
    FROM typed WHERE status = 'PENDING' GROUP BY ALL
)
SELECT p.transaction_id, p.loan_reference_id, s.payment_date, p.first_pending_file, s.status AS final_status,
       s.status <> 'PENDING' AS resolved,
       CASE WHEN s.status <> 'PENDING' THEN s.source_file END AS resolution_file,
       CASE WHEN s.status <> 'PENDING' THEN
           (CAST(strptime(regexp_extract(s.source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE)
            - CAST(strptime(regexp_extract(p.first_pending_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE))::INTEGER
       END AS days_to_resolution
FROM pending p LEFT JOIN silver s USING (transaction_id, loan_reference_id)
