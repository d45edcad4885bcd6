-- Annualised return and volatility of each market index per calendar year (252 trading days).
WITH wanted AS (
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
rets AS (
    SELECT trading_symbol, instrument_token, trade_date,
           CASE WHEN prev_close IS NULL OR prev_close = 0 OR close IS NULL THEN NULL ELSE close / prev_close - 1 END AS pct_change
    FROM prev
),
logs AS (
    SELECT *, CASE WHEN pct_change = -1 THEN NULL ELSE ln(1 + pct_change) END AS log_return
    FROM rets WHERE pct_change IS NOT NULL
)
SELECT instrument_token, CAST(year(trade_date) AS INTEGER) AS year, min(trading_symbol) AS trading_symbol,
       count(*) AS n_returns, exp(252 * avg(log_return)) - 1 AS annual_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(pct_change) * sqrt(252) END AS annual_volatility
FROM logs
GROUP BY instrument_token, year(trade_date)
