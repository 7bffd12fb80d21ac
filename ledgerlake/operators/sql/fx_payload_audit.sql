-- Landed payload counts per landing date by cause (DuckDB).
WITH classified AS (
    SELECT *,
           (result IS DISTINCT FROM 'success' OR rates IS NULL) AS is_error,
           (NOT (result IS DISTINCT FROM 'success' OR rates IS NULL) AND cardinality(rates) = 0) AS is_empty
    FROM fx_landed
)
SELECT landing_date, count(*) AS files,
       count(*) FILTER (WHERE is_error) AS error_payloads,
       count(*) FILTER (WHERE is_empty) AS empty_payloads,
       count(*) FILTER (WHERE NOT is_error AND NOT is_empty) AS usable_payloads,
       coalesce(sum(len(list_filter(map_values(rates), lambda x: x IS NULL))), 0)::BIGINT AS null_values,
       coalesce(sum(len(list_filter(map_values(rates), lambda x: x = 0))), 0)::BIGINT AS zero_rates,
       coalesce(sum(len(list_filter(map_values(rates), lambda x: x IS NOT NULL))), 0)::BIGINT AS silver_rows,
       count(DISTINCT CASE WHEN NOT is_error AND NOT is_empty THEN (base_code, time_last_update_unix) END)
           AS distinct_quotes
FROM classified
GROUP BY landing_date
