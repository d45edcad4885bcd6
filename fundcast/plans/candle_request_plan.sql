-- Five-year half-open request windows from 2001-01-01 to 2026-01-01 for every NSE or BSE instrument.
WITH tokens AS (
    SELECT DISTINCT instrument_token FROM instrument_master WHERE exchange IN ('NSE', 'BSE')
),
starts AS (
    SELECT instrument_token,
           unnest(generate_series(TIMESTAMP '2001-01-01', TIMESTAMP '2025-12-31', INTERVAL 5 YEAR)) AS s
    FROM tokens
)
SELECT instrument_token, CAST(s AS DATE) AS chunk_from,
       least(CAST(s + INTERVAL 5 YEAR AS DATE), DATE '2026-01-01') AS chunk_to
FROM starts
