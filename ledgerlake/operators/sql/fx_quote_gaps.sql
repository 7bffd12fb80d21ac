-- Runs of days without a quote between observed dates of each pair (DuckDB).
WITH days AS (
    SELECT DISTINCT base_code AS source_currency, e.key AS target_currency,
           DATE '1970-01-01' + CAST(floor(time_last_update_unix / 86400) AS INTEGER) AS d
    FROM (SELECT base_code, time_last_update_unix, unnest(map_entries(rates)) AS e FROM fx_landed)
    WHERE e.value IS NOT NULL
), nxt AS (
    SELECT *, lead(d) OVER (PARTITION BY source_currency, target_currency ORDER BY d) AS next_d FROM days
)
SELECT source_currency, target_currency, d AS gap_start, next_d AS gap_end, (next_d - d - 1)::INTEGER AS missing_days
FROM nxt WHERE next_d - d > 1
