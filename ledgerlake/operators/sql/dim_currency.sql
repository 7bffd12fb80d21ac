-- Currency dimension with quote coverage, latest daily USD rate and loan count (DuckDB).
WITH {loan_checks}, {fx_daily}, coverage AS (
    SELECT currency, min(rate_date) AS first_quote_date, max(rate_date) AS last_quote_date,
           arg_max(usd_rate, rate_date) AS latest_rate
    FROM usd_daily GROUP BY currency
), counts AS (SELECT currency, count(*) AS loan_count FROM loans GROUP BY currency)
SELECT c.currency, c.location, c.region, v.first_quote_date, v.last_quote_date, v.latest_rate,
       coalesce(n.loan_count, 0)::BIGINT AS loan_count
FROM currency_lookup c LEFT JOIN coverage v USING (currency) LEFT JOIN counts n USING (currency)
