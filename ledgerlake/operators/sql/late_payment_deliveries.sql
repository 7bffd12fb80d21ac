-- Lines delivered later than the day after the payment, per drop date and channel (DuckDB).
WITH {payment_checks}, lines AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS drop_date
    FROM typed
)
SELECT drop_date, payment_channel, count(*) AS rows,
       count(*) FILTER (WHERE drop_date - payment_date > 1) AS late_rows,
       max(drop_date - payment_date)::INTEGER AS max_delay_days,
       coalesce(sum(amount) FILTER (WHERE drop_date - payment_date > 1 AND status = 'SETTLED'), 0)::DECIMAL(18,2)
           AS late_settled_amount
FROM lines GROUP BY ALL
