-- Fetches that yield no NAV rows, with the first reason that applies.
WITH parsed AS (
    SELECT fetch_id, scheme_code, fetched_at, http_status, error,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
    FROM nav_fetches
),
classified AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'transport'
                WHEN http_status <> 200 THEN 'http_status'
                WHEN j IS NULL
                     OR coalesce(json_type(j), '') <> 'OBJECT'
                     OR coalesce(json_type(j, '$.meta.scheme_code'), '') NOT IN ('BIGINT', 'UBIGINT')
                     OR coalesce(json_type(j, '$.data'), '') <> 'ARRAY' THEN 'malformed'
                WHEN json_array_length(j, '$.data') = 0 THEN 'empty'
           END AS reason
    FROM parsed
)
SELECT fetch_id, scheme_code, fetched_at, http_status, error, reason
FROM classified
WHERE reason IS NOT NULL
