-- Per drop file: raw lines rejected, kept or superseded (DuckDB).
WITH {payment_checks}, per_file AS (
    SELECT source_file, count(*) AS raw_rows,
           count(*) FILTER (WHERE NOT (ok_txn AND ok_loan AND ok_amount AND ok_currency AND ok_status
                                       AND ts IS NOT NULL)) AS rejected_rows
    FROM checked GROUP BY source_file
), repeats AS (
    SELECT source_file, sum(n - 1)::BIGINT AS exact_repeats FROM (
        SELECT source_file, count(*) AS n FROM payment_drops GROUP BY transaction_id, loan_reference_id, amount, currency, customer_location, payment_channel, status, transaction_timestamp, source_file) GROUP BY source_file
), kept AS (
    SELECT source_file, count(*) AS kept_rows,
           coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0)::DECIMAL(18,2) AS settled_amount
    FROM silver GROUP BY source_file
)
SELECT f.source_file, f.raw_rows, f.rejected_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       f.raw_rows - f.rejected_rows - coalesce(k.kept_rows, 0) AS superseded_rows,
       coalesce(r.exact_repeats, 0)::BIGINT AS exact_repeats, coalesce(k.settled_amount, 0)::DECIMAL(18,2) AS settled_amount
FROM per_file f LEFT JOIN kept k USING (source_file) LEFT JOIN repeats r USING (source_file)
