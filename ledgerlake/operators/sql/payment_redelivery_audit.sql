-- Payments delivered more than once, with versions and whether the status changed (DuckDB).
WITH {payment_checks}
SELECT transaction_id, loan_reference_id, count(*) AS deliveries,
       count(DISTINCT (amount, currency, customer_location, payment_channel, status, transaction_timestamp,
                       payment_date)) AS versions,
       count(DISTINCT source_file) AS files, min(source_file) AS first_file, max(source_file) AS last_file,
       list_sort(list_distinct(list(status))) AS statuses, count(DISTINCT status) >= 2 AS status_changed
FROM typed GROUP BY transaction_id, loan_reference_id HAVING count(*) > 1
