-- Daily opening rate per pair, the previous observed date's rate and the change (DuckDB).
WITH silver AS (
    SELECT base_code AS source_currency, time_last_update_unix AS t, e.key AS target_currency, e.value AS exchange_rate
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL AND time_last_update_unix IS NOT NULL
), ranked AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS exchange_date,
           row_number() OVER (PARTITION BY source_currency, target_currency,
                                           DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER)
                              ORDER BY t, exchange_rate) AS rn
    FROM silver
), daily AS (
    SELECT exchange_date, source_currency, target_currency, exchange_rate,
           lag(exchange_rate) OVER (PARTITION BY source_currency, target_currency ORDER BY exchange_date) AS prev
    FROM ranked WHERE rn = 1
)
SELECT exchange_date, source_currency, target_currency,
       round(exchange_rate::VARCHAR::DECIMAL(38,24), 4)::DOUBLE AS exchange_rate,
       round(prev::VARCHAR::DECIMAL(38,24), 4)::DOUBLE AS previous_day_rate,
       round(exchange_rate::VARCHAR::DECIMAL(36,18) - prev::VARCHAR::DECIMAL(36,18), 4)::DOUBLE AS rate_variance
FROM daily
