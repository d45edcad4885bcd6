-- One daily bar per instrument and exchange-local trading day (UTC+05:30):
-- the copy from the latest request window wins.
SELECT instrument_token, trade_date, open, high, low, close, volume
FROM (
    SELECT *,
           DATE '1970-01-01' + CAST(floor((epoch_us(candle_ts) + 19800000000) / 86400000000) AS INTEGER) AS trade_date
    FROM price_candles
    WHERE "interval" = 'day'
)
QUALIFY row_number() OVER (PARTITION BY instrument_token, trade_date ORDER BY request_from DESC, candle_ts DESC) = 1
