-- Gateway ids shared by payments of different loans (DuckDB).
WITH {payment_checks}, keys AS (
    SELECT upper(trim(transaction_id)) AS transaction_id, lower(trim(loan_reference_id)) AS loan_reference_id
    FROM checked WHERE ok_txn AND ok_loan AND ok_amount AND ok_currency AND ok_status AND ts IS NOT NULL
)
SELECT transaction_id, count(DISTINCT loan_reference_id) AS loan_count, count(*) AS row_count,
       list_sort(list_distinct(list(loan_reference_id))) AS loan_ids
FROM keys GROUP BY transaction_id HAVING count(DISTINCT loan_reference_id) >= 2
