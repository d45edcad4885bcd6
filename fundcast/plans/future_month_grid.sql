-- Sixty future month starts per region after its last inflation month on or before 2024-08-01.
-- Clean panel: parsed month dates, NaN as NULL, latest load per series and date (ties: larger value).
WITH typed AS (
    SELECT region_id, series_key,
           CASE WHEN contains(period, '/') THEN CAST(try_strptime(period, '%m/%d/%Y') AS DATE)
                ELSE CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS period_date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
    FROM macro_observations
),
panel AS (
    SELECT region_id, series_key, period_date, value, loaded_at
    FROM typed
    WHERE period_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id, series_key, period_date
                               ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
),
last_month AS (
    SELECT region_id, max(period_date) AS last_month
    FROM panel
    WHERE series_key = 'CPI_YOY_PCT' AND day(period_date) = 1 AND period_date <= DATE '2024-08-01'
    GROUP BY region_id
),
steps AS (
    SELECT region_id, last_month, unnest(range(1, 61)) AS step FROM last_month
)
SELECT region_id, CAST(step AS INTEGER) AS step, CAST(last_month + to_months(CAST(step AS INTEGER)) AS DATE) AS period_date
FROM steps
