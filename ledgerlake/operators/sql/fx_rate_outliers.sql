-- Zero rates and daily moves beyond four times the previous day's 30-day volatility (DuckDB).
WITH silver AS (
    SELECT base_code AS source_currency, time_last_update_unix AS t, e.key AS target_currency, e.value AS rate
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL AND time_last_update_unix IS NOT NULL
), daily AS (
    SELECT source_currency, target_currency, d AS exchange_date, rate AS exchange_rate FROM (
        SELECT *, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS d,
               row_number() OVER (PARTITION BY source_currency, target_currency,
                                               DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER)
                                  ORDER BY t, rate) AS rn
        FROM silver) WHERE rn = 1
), changes AS (
    SELECT *, CASE WHEN exchange_rate > 0 AND lag(exchange_rate) OVER w > 0
                   THEN ln(exchange_rate / lag(exchange_rate) OVER w) END AS log_change
    FROM daily WINDOW w AS (PARTITION BY source_currency, target_currency ORDER BY exchange_date)
), vols AS (
    SELECT *, CASE WHEN count(log_change) OVER w30 >= 2 THEN stddev_samp(log_change) OVER w30 END AS vol30
    FROM changes
    WINDOW w30 AS (PARTITION BY source_currency, target_currency ORDER BY exchange_date
                   RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
), flagged AS (
    SELECT *, lag(vol30) OVER (PARTITION BY source_currency, target_currency ORDER BY exchange_date) AS prior_vol
    FROM vols
)
SELECT source_currency, target_currency, exchange_date, exchange_rate, log_change, prior_vol,
       CASE WHEN exchange_rate = 0 THEN 'zero_rate' ELSE 'jump' END AS reason
FROM flagged
WHERE exchange_rate = 0
   OR (log_change IS NOT NULL AND prior_vol > 0 AND abs(log_change) > 4 * prior_vol)
