-- Every field of accepted payloads with its JSON value type and first and last appearance (DuckDB).
WITH parsed AS (
    SELECT fetched_at, status_code, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
    FROM fx_responses
), accepted AS (
    SELECT fetched_at, j FROM parsed
    WHERE status_code = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_extract_string(j, '$.result') = 'success' AND json_type(j, '$.rates') = 'OBJECT'
), fields AS (
    SELECT fetched_at, k AS field, json_type(j, '$."' || k || '"') AS ty FROM accepted, unnest(json_keys(j)) AS u(k)
    UNION ALL
    SELECT fetched_at, 'rates.' || k, json_type(json_extract(j, '$.rates'), '$."' || k || '"')
    FROM accepted, unnest(json_keys(j, '$.rates')) AS u(k)
), kinds AS (
    SELECT *, CASE WHEN ty IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' WHEN ty = 'DOUBLE' THEN 'double'
                   WHEN ty = 'VARCHAR' THEN 'string' WHEN ty = 'OBJECT' THEN 'object' WHEN ty = 'BOOLEAN' THEN 'boolean'
                   WHEN ty = 'NULL' THEN NULL ELSE 'other' END AS kind
    FROM fields
), grouped AS (
    SELECT field, list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL)) AS ks, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen, count(*) AS payload_count
    FROM kinds GROUP BY field
)
SELECT field,
       CASE WHEN len(ks) = 0 THEN 'null'
            WHEN len(list_filter(ks, lambda x: x <> 'integer')) = 0 THEN 'integer'
            WHEN len(list_filter(ks, lambda x: x NOT IN ('integer', 'double'))) = 0 THEN 'double'
            WHEN list_contains(ks, 'string') THEN 'string'
            WHEN len(list_filter(ks, lambda x: x <> 'object')) = 0 THEN 'object'
            WHEN len(list_filter(ks, lambda x: x <> 'boolean')) = 0 THEN 'boolean'
            ELSE 'string' END AS value_type,
       first_seen, last_seen, payload_count
FROM grouped
