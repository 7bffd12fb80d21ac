-- Landed payloads older than one landed before them for the same base (DuckDB).
WITH rows AS (
    SELECT file_path, landing_date, base_code, time_last_update_unix AS t FROM fx_landed
    WHERE base_code IS NOT NULL AND time_last_update_unix IS NOT NULL
), newest AS (
    SELECT a.*, (SELECT max(b.t) FROM rows b WHERE b.base_code = a.base_code AND b.file_path < a.file_path) AS newest
    FROM rows a
)
SELECT file_path, landing_date, to_timestamp(t) AS quote_time, to_timestamp(newest) AS newest_quote_time,
       (newest - t)::BIGINT AS lag_seconds
FROM newest WHERE t < newest
