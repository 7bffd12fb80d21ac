-- New-loan facts with the as-of USD rate at origination (DuckDB); a shared step.
new_loans AS (
    SELECT l.loan_id, l.origination_date,
           (year(l.origination_date) * 10000 + month(l.origination_date) * 100 + day(l.origination_date))::INTEGER
               AS date_key,
           sha256(lower(trim(regexp_replace(coalesce(l.first_name, ''), '\s+', ' ', 'g'))) || '|'
                  || lower(trim(regexp_replace(coalesce(l.last_name, ''), '\s+', ' ', 'g'))) || '|'
                  || coalesce(strftime(l.dob, '%Y-%m-%d'), '')) AS borrower_key,
           l.currency, c.region, l.product_type, l.risk_tier, l.term_months, l.apr_pct, l.monthly_emi,
           l.principal_amount AS principal_local, d.rate_date, d.usd_rate,
           CASE WHEN d.usd_rate <> 0 THEN
               round((l.principal_amount::DOUBLE / d.usd_rate)::VARCHAR::DECIMAL(38,12), 2)::DECIMAL(18,2) END
               AS principal_usd
    FROM loans l ASOF LEFT JOIN usd_daily d ON l.currency = d.currency AND l.origination_date >= d.rate_date
    LEFT JOIN currency_lookup c ON c.currency = l.currency
)
