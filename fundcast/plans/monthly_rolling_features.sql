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
),
-- Linear interpolation in days between the nearest observed neighbours; trailing gaps carry the last value.
neighbours AS (
    SELECT *,
           last_value(CASE WHEN value IS NOT NULL THEN period_date END IGNORE NULLS) OVER back AS ta,
           last_value(value IGNORE NULLS) OVER back AS a,
           first_value(CASE WHEN value IS NOT NULL THEN period_date END IGNORE NULLS) OVER ahead AS tb,
           first_value(value IGNORE NULLS) OVER ahead AS b
    FROM regular
    WINDOW back AS (PARTITION BY region_id, series_key ORDER BY period_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY region_id, series_key ORDER BY period_date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT region_id, series_key, period_date,
           CASE WHEN value IS NOT NULL THEN value
                WHEN a IS NOT NULL AND b IS NOT NULL
                    THEN a + (b - a) * datediff('day', ta, period_date) / datediff('day', ta, tb)
                WHEN a IS NOT NULL THEN a END AS value,
           value IS NULL AND a IS NOT NULL AS imputed
    FROM neighbours
)
SELECT region_id, series_key, period_date,
       CASE WHEN count(value) OVER w3 = 3 THEN avg(value) OVER w3 END AS roll_mean_3,
       CASE WHEN count(value) OVER w6 = 6 THEN avg(value) OVER w6 END AS roll_mean_6,
       CASE WHEN count(value) OVER w12 = 12 THEN avg(value) OVER w12 END AS roll_mean_12,
       CASE WHEN count(value) OVER w3 = 3 THEN stddev_samp(value) OVER w3 END AS roll_std_3,
       CASE WHEN count(value) OVER w6 = 6 THEN stddev_samp(value) OVER w6 END AS roll_std_6,
       CASE WHEN count(value) OVER w12 = 12 THEN stddev_samp(value) OVER w12 END AS roll_std_12
FROM filled
WINDOW w3 AS (PARTITION BY region_id, series_key ORDER BY period_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY region_id, series_key ORDER BY period_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY region_id, series_key ORDER BY period_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
