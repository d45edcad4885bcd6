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
-- Regular calendar: every month start from each series' first to last month-start row.
starts AS (
    SELECT region_id, series_key, period_date, value FROM panel WHERE day(period_date) = 1
),
bounds AS (
    SELECT region_id, series_key, min(period_date) AS first_month, max(period_date) AS last_month
    FROM starts GROUP BY region_id, series_key
),
calendar AS (
    SELECT region_id, series_key,
           CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS period_date
    FROM bounds
),
regular AS (
    SELECT c.region_id, c.series_key, c.period_date, s.value
    FROM calendar c LEFT JOIN starts s USING (region_id, series_key, period_date)
)
SELECT region_id, series_key, period_date, value FROM regular
