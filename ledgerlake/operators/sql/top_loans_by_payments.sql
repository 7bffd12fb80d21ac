-- Top 20 loans per currency by settled amount (DuckDB).
WITH {payment_checks}, totals AS (
    SELECT currency, loan_reference_id, sum(amount)::DECIMAL(18,2) AS settled_amount, count(*) AS settled_count
    FROM silver WHERE status = 'SETTLED' GROUP BY ALL
)
SELECT currency, rank::INTEGER AS rank, loan_reference_id, settled_amount, settled_count FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY settled_amount DESC, loan_reference_id) AS rank
    FROM totals)
WHERE rank <= 20
