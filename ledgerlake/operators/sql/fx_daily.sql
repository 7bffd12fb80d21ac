-- Daily USD rate per currency: earliest quote of the UTC day, equal times keeping the lowest rate (DuckDB); a shared step.
usd_quotes AS (
    SELECT e.key AS currency, time_last_update_unix AS t, e.value AS rate,
           DATE '1970-01-01' + CAST(floor(time_last_update_unix / 86400) AS INTEGER) AS rate_date
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL AND time_last_update_unix IS NOT NULL AND base_code = 'USD'
), usd_daily AS (
    SELECT currency, rate_date, rate AS usd_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY t, rate) AS rn FROM usd_quotes)
    WHERE rn = 1
)
