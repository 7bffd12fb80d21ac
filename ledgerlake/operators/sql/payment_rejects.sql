-- Raw payment lines failing a check, with the failing columns in table order (DuckDB).
WITH {payment_checks}
SELECT transaction_id, loan_reference_id, amount, currency, customer_location, payment_channel, status,
       transaction_timestamp, source_file,
       list_filter([CASE WHEN NOT ok_txn THEN 'transaction_id' END,
                    CASE WHEN NOT ok_loan THEN 'loan_reference_id' END,
                    CASE WHEN NOT ok_amount THEN 'amount' END,
                    CASE WHEN NOT ok_currency THEN 'currency' END,
                    CASE WHEN NOT ok_status THEN 'status' END,
                    CASE WHEN ts IS NULL THEN 'transaction_timestamp' END], lambda x: x IS NOT NULL) AS failed_columns
FROM checked
WHERE NOT (ok_txn AND ok_loan AND ok_amount AND ok_currency AND ok_status AND ts IS NOT NULL)
