-- Minute bars rolled up to one daily bar per instrument and exchange-local day (UTC+05:30).
-- A bar time counts once (the copy from the latest request window).
WITH bars AS (
    SELECT instrument_token, candle_ts, open, high, low, close, volume,
           DATE '1970-01-01' + CAST(floor((epoch_us(candle_ts) + 19800000000) / 86400000000) AS INTEGER) AS trade_date
    FROM price_candles
    WHERE "interval" = 'minute'
    QUALIFY row_number() OVER (PARTITION BY instrument_token, candle_ts ORDER BY request_from DESC) = 1
)
SELECT instrument_token, trade_date, count(*) AS bars,
       arg_min({'v': open}, candle_ts).v AS open, max(high) AS high, min(low) AS low,
       arg_max({'v': close}, candle_ts).v AS close, coalesce(sum(volume), 0) AS volume,
       min(candle_ts) AS first_ts, max(candle_ts) AS last_ts
FROM bars
GROUP BY instrument_token, trade_date
