-- Every calendar day spanned by loans, payments and quotes (DuckDB).
WITH {loan_checks}, {payment_checks}, quote_days AS (
    SELECT DATE '1970-01-01' + CAST(floor(time_last_update_unix / 86400) AS INTEGER) AS d
    FROM (SELECT time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed) WHERE e.value IS NOT NULL
), span AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT origination_date AS d FROM loans UNION ALL SELECT payment_date FROM silver UNION ALL SELECT d FROM quote_days)
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span
)
SELECT (year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date))::INTEGER AS date_key,
       calendar_date, year(calendar_date)::INTEGER AS year, quarter(calendar_date)::INTEGER AS quarter,
       month(calendar_date)::INTEGER AS month, day(calendar_date)::INTEGER AS day,
       isodow(calendar_date)::INTEGER AS iso_weekday, isodow(calendar_date) >= 6 AS is_weekend,
       calendar_date = last_day(calendar_date) AS is_month_end
FROM days
