-- NAV history of the master schemes: usable fetches flattened, latest fetch per scheme and date.
WITH master AS (
    SELECT c.scheme_code, c.scheme_name, c.isin_growth, c.isin_div_reinvestment,
           f.tradingsymbol, f.amc, f.name, f.dividend_type, f.scheme_type, f.plan
    FROM scheme_catalog c
    JOIN broker_funds f ON f.tradingsymbol = c.isin_growth
    WHERE (c.isin_growth IS NOT NULL OR c.isin_div_reinvestment IS NOT NULL)
      AND (f.amc IS NOT NULL OR f.name IS NOT NULL)
),
usable AS (
    SELECT fetch_id, scheme_code AS requested_code, fetched_at, body,
           CAST(json_extract(body, '$.meta.scheme_code') AS BIGINT) AS meta_code
    FROM nav_fetches
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.meta.scheme_code') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.data') = 'ARRAY'
      AND scheme_code IN (SELECT scheme_code FROM master)
),
items AS (
    SELECT fetch_id, meta_code AS scheme_code, fetched_at, unnest(json_extract(body, '$.data[*]')) AS item
    FROM usable
),
typed AS (
    SELECT fetch_id, scheme_code, fetched_at,
           CAST(try_strptime(json_extract_string(item, '$.date'), '%d-%m-%Y') AS DATE) AS nav_date,
           TRY_CAST(json_extract_string(item, '$.nav') AS DOUBLE) AS x
    FROM items
),
history AS (
    SELECT scheme_code, nav_date,
           CASE WHEN x > 0 AND NOT isnan(x) AND NOT isinf(x) THEN x END AS nav, fetch_id
    FROM typed
    WHERE nav_date IS NOT NULL AND scheme_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
returns AS (
    SELECT scheme_code, nav_date, CAST(year(nav_date) AS INTEGER) AS year,
           nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS simple_return
    FROM history
),
daily AS (
    SELECT scheme_code, nav_date, year, simple_return, ln(1 + simple_return) AS log_return
    FROM returns WHERE simple_return IS NOT NULL
),
attributes AS (
    SELECT scheme_code, min({'tradingsymbol': tradingsymbol, 'amc': amc, 'name': name, 'scheme_name': scheme_name}) AS a
    FROM master GROUP BY scheme_code
)
SELECT d.scheme_code, d.year, count(*) AS n_returns, exp(252 * avg(d.log_return)) - 1 AS annual_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(d.simple_return) * sqrt(252) END AS annual_volatility,
       any_value(t.a.tradingsymbol) AS tradingsymbol, any_value(t.a.amc) AS amc, any_value(t.a.name) AS name,
       any_value(t.a.scheme_name) AS scheme_name
FROM daily d LEFT JOIN attributes t USING (scheme_code)
GROUP BY d.scheme_code, d.year
