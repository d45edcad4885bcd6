-- Daily simple and log returns of each futures ticker's close; no filling across NULL or zero closes.
WITH long AS (
    SELECT trade_date, ticker, close
    FROM (
        SELECT trade_date, 'gold_fut' AS ticker, open.gold_fut AS o, high.gold_fut AS h, low.gold_fut AS l,
               close.gold_fut AS close, volume.gold_fut AS v
        FROM commodity_prices
        UNION ALL
        SELECT trade_date, 'silver_fut', open.silver_fut, high.silver_fut, low.silver_fut, close.silver_fut, volume.silver_fut
        FROM commodity_prices
        UNION ALL
        SELECT trade_date, 'crude_fut', open.crude_fut, high.crude_fut, low.crude_fut, close.crude_fut, volume.crude_fut
        FROM commodity_prices
    )
    WHERE o IS NOT NULL OR h IS NOT NULL OR l IS NOT NULL OR close IS NOT NULL OR v IS NOT NULL
),
prev AS (
    SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
    FROM long
),
pct AS (
    SELECT ticker, trade_date, close,
           CASE WHEN prev_close IS NULL OR prev_close = 0 OR close IS NULL THEN NULL ELSE close / prev_close - 1 END AS pct_change
    FROM prev
)
SELECT ticker, trade_date, close, pct_change,
       CASE WHEN pct_change = -1 THEN NULL ELSE ln(1 + pct_change) END AS log_return
FROM pct
WHERE pct_change IS NOT NULL
