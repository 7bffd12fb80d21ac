-- Monthly average, extremes, opening and closing daily rate per pair (DuckDB).
WITH silver AS (
    SELECT base_code AS source_currency, time_last_update_unix AS t, e.key AS target_currency, e.value AS exchange_rate
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL AND time_last_update_unix IS NOT NULL
), ranked AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS d,
           row_number() OVER (PARTITION BY source_currency, target_currency,
                                           DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER)
                              ORDER BY t, exchange_rate) AS rn
    FROM silver
)
SELECT source_currency, target_currency, strftime(d, '%Y-%m') AS year_month,
       count(*)::INTEGER AS days_observed, avg(exchange_rate) AS avg_rate, min(exchange_rate) AS min_rate,
       max(exchange_rate) AS max_rate, arg_min(exchange_rate, d) AS open_rate, arg_max(exchange_rate, d) AS close_rate
FROM ranked WHERE rn = 1
GROUP BY ALL
