-- Yearly correlation and beta of each scheme's daily returns against the MKT 50 index returns.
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
wanted AS (
    SELECT * FROM instrument_master WHERE tradingsymbol IN ('MKT 50', 'MKT BANK', 'MKT MIDCAP 100')
),
tokens AS (
    SELECT tradingsymbol, instrument_token FROM wanted
    QUALIFY row_number() OVER (PARTITION BY tradingsymbol ORDER BY exchange <> 'NSE', instrument_token) = 1
),
closes AS (
    SELECT instrument_token, trade_date, close
    FROM (
        SELECT *,
               DATE '1970-01-01' + CAST(floor((epoch_us(candle_ts) + 19800000000) / 86400000000) AS INTEGER) AS trade_date
        FROM price_candles
        WHERE "interval" = 'day'
    )
    QUALIFY row_number() OVER (PARTITION BY instrument_token, trade_date ORDER BY request_from DESC, candle_ts DESC) = 1
),
prev AS (
    SELECT t.tradingsymbol AS trading_symbol, c.instrument_token, c.trade_date, c.close,
           lag(c.close) OVER (PARTITION BY c.instrument_token ORDER BY c.trade_date) AS prev_close
    FROM closes c JOIN tokens t USING (instrument_token)
),
pct AS (
    SELECT trading_symbol, instrument_token, trade_date, close,
           CASE WHEN prev_close IS NULL OR prev_close = 0 OR close IS NULL THEN NULL ELSE close / prev_close - 1 END AS pct_change
    FROM prev
),
pairs AS (
    SELECT d.scheme_code, d.year, d.simple_return AS f, p.pct_change AS m
    FROM daily d
    JOIN pct p ON p.trade_date = d.nav_date AND p.trading_symbol = 'MKT 50'
    WHERE p.pct_change IS NOT NULL
)
SELECT scheme_code, year, count(*) AS n_pairs,
       CASE WHEN stddev_samp(f) * stddev_samp(m) = 0 THEN NULL
            ELSE covar_samp(f, m) / (stddev_samp(f) * stddev_samp(m)) END AS correlation,
       CASE WHEN var_samp(m) = 0 THEN NULL ELSE covar_samp(f, m) / var_samp(m) END AS beta
FROM pairs
GROUP BY scheme_code, year
HAVING count(*) >= 3
