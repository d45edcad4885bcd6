-- One row per trading day and futures ticker where any of the ticker's fields is present.
SELECT trade_date, ticker, open, high, low, close, volume
FROM (
    SELECT trade_date, 'gold_fut' AS ticker, open.gold_fut AS open, high.gold_fut AS high, low.gold_fut AS low,
           close.gold_fut AS close, volume.gold_fut AS volume
    FROM commodity_prices
    UNION ALL
    SELECT trade_date, 'silver_fut', open.silver_fut, high.silver_fut, low.silver_fut, close.silver_fut, volume.silver_fut
    FROM commodity_prices
    UNION ALL
    SELECT trade_date, 'crude_fut', open.crude_fut, high.crude_fut, low.crude_fut, close.crude_fut, volume.crude_fut
    FROM commodity_prices
)
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume IS NOT NULL
