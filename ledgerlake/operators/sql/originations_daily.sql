-- Daily originations per currency and product (DuckDB).
WITH {loan_checks}, {fx_daily}, {new_loans_steps}
SELECT origination_date, currency, product_type, count(*) AS loan_count,
       sum(principal_local)::DECIMAL(18,2) AS principal_local, sum(principal_usd)::DECIMAL(18,2) AS principal_usd,
       count(*) FILTER (WHERE principal_usd IS NULL) AS unconverted_count
FROM new_loans GROUP BY ALL
