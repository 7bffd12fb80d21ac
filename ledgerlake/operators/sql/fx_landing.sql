-- Accepted response bodies with their landing folder and logical file name (DuckDB).
WITH parsed AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j FROM fx_responses
)
SELECT request_id, CAST(fetched_at AS DATE) AS landing_date,
       'exchange_rates_' || strftime(fetched_at, '%Y-%m-%d_%H%M%S') || '.json' AS file_name,
       'landing_date=' || strftime(fetched_at, '%Y-%m-%d') || '/exchange_rates_'
           || strftime(fetched_at, '%Y-%m-%d_%H%M%S') || '.json' AS path,
       body
FROM parsed
WHERE status_code = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND json_extract_string(j, '$.result') = 'success' AND json_type(j, '$.rates') = 'OBJECT'
