-- Instrument token of each market index symbol: the NSE listing if any, then the smallest token.
WITH wanted AS (
    SELECT * FROM instrument_master WHERE tradingsymbol IN ('MKT 50', 'MKT BANK', 'MKT MIDCAP 100')
),
counts AS (
    SELECT tradingsymbol, count(DISTINCT instrument_token) AS matches FROM wanted GROUP BY tradingsymbol
),
pick AS (
    SELECT tradingsymbol, instrument_token, exchange FROM wanted
    QUALIFY row_number() OVER (PARTITION BY tradingsymbol ORDER BY exchange <> 'NSE', instrument_token) = 1
)
SELECT p.tradingsymbol, p.instrument_token, p.exchange, c.matches
FROM pick p JOIN counts c USING (tradingsymbol)
