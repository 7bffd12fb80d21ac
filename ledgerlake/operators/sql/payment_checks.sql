-- Checked and typed payment lines (DuckDB); the shared first step of the payment statements.
checked AS (
    SELECT *,
           coalesce(length(trim(transaction_id)) > 0, false) AS ok_txn,
           coalesce(length(trim(loan_reference_id)) > 0, false) AS ok_loan,
           coalesce(regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?'), false) AS ok_amount,
           coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{3}'), false) AS ok_currency,
           coalesce(upper(trim(status)) IN ('SETTLED', 'FAILED', 'PENDING'), false) AS ok_status,
           CASE WHEN regexp_full_match(trim(transaction_timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(transaction_timestamp), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(trim(transaction_timestamp), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN try_strptime(trim(transaction_timestamp), '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM payment_drops
), typed AS (
    SELECT upper(trim(transaction_id)) AS transaction_id, lower(trim(loan_reference_id)) AS loan_reference_id,
           replace(trim(amount), ',', '')::DECIMAL(18,2) AS amount, upper(trim(currency)) AS currency,
           trim(customer_location) AS customer_location, trim(payment_channel) AS payment_channel,
           upper(trim(status)) AS status, ts AS transaction_timestamp, CAST(ts AS DATE) AS payment_date, source_file
    FROM checked
    WHERE ok_txn AND ok_loan AND ok_amount AND ok_currency AND ok_status AND ts IS NOT NULL
), silver AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id, loan_reference_id
            ORDER BY source_file DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
                     customer_location DESC NULLS LAST, payment_channel DESC NULLS LAST, status DESC NULLS LAST,
                     transaction_timestamp DESC NULLS LAST, payment_date DESC NULLS LAST) AS rn
        FROM typed)
    WHERE rn = 1
)
