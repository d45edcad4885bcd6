-- Yearly returns of buying a scheme on every date and selling it 1, 3 or 5 years later, at the latest NAV by then.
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
priced AS (
    SELECT scheme_code, nav_date, nav, max(nav_date) OVER (PARTITION BY scheme_code) AS last_date
    FROM history WHERE nav IS NOT NULL
),
bought AS (
    SELECT scheme_code, nav_date, nav, years, CAST(nav_date + to_years(years) AS DATE) AS sale_date
    FROM priced, (VALUES (1), (3), (5)) AS held(years)
    WHERE CAST(nav_date + to_years(years) AS DATE) <= last_date
),
earned AS (
    SELECT b.scheme_code, b.years, b.nav_date, pow(s.nav / b.nav, 1.0::DOUBLE / b.years) - 1 AS earned
    FROM bought b ASOF JOIN priced s ON b.scheme_code = s.scheme_code AND b.sale_date >= s.nav_date
)
SELECT scheme_code, CAST(years AS INTEGER) AS years, count(*) AS purchases, min(earned) AS worst_return,
       median(earned) AS median_return, max(earned) AS best_return,
       avg(CASE WHEN earned < 0 THEN 1.0::DOUBLE ELSE 0.0 END) AS loss_share,
       arg_min(nav_date, (earned, nav_date)) AS worst_purchase
FROM earned
GROUP BY scheme_code, years
