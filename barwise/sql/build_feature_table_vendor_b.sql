-- Vendor B features: canonical bars, SMA, EMA, DEMA and up-day ratio from closes, labels, gate.
WITH RECURSIVE b AS (
    SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS d FROM vendor_b_bars
),
bars AS (
    SELECT symbol, d AS date, open, high, low, close, volume, trade_count, vwap FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, d
            ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, trade_count DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, vwap DESC NULLS LAST) AS rn
        FROM b
    ) WHERE rn = 1
),
series AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
    FROM bars WHERE close IS NOT NULL
),
ema(symbol, rn, date, e1, e2) AS (
    SELECT symbol, rn, date, close, close FROM series WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn, s.date,
           (1 - 2.0::DOUBLE / 11) * e.e1 + (2.0::DOUBLE / 11) * s.close,
           (1 - 2.0::DOUBLE / 11) * e.e2 + (2.0::DOUBLE / 11) * ((1 - 2.0::DOUBLE / 11) * e.e1 + (2.0::DOUBLE / 11) * s.close)
    FROM ema e JOIN series s ON s.symbol = e.symbol AND s.rn = e.rn + 1
),
windows AS (
    SELECT *,
           CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma,
           CAST(close > lag(close) OVER w AS INTEGER) AS rise,
           count(close) OVER w14 AS n14,
           lead(close) OVER w AS next_close,
           close - open AS change,
           max(date) OVER (PARTITION BY symbol) AS newest
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
labelled AS (
    SELECT *,
           CASE WHEN n14 = 14 THEN sum(rise) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) / 14.0 END AS up_day_ratio
    FROM windows
),
verdict AS (
    SELECT symbol,
           (coalesce(open, 0) BETWEEN 1 AND 5000) AND (coalesce(high, 0) BETWEEN 1 AND 5000)
           AND (coalesce(low, 0) BETWEEN 1 AND 5000) AND (coalesce(close, 0) BETWEEN 1 AND 5000) AS accepted
    FROM labelled WHERE date = newest
)
SELECT l.symbol, l.date, l.open, l.high, l.low, l.close, l.volume, l.trade_count, l.vwap,
       l.sma, e.e1 AS ema, 2 * e.e1 - e.e2 AS dema, l.up_day_ratio, l.change,
       CASE WHEN l.change > 0 THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN l.change > 0 THEN 'buy' ELSE 'sell' END AS advice,
       l.next_close
FROM labelled l JOIN verdict v USING (symbol)
LEFT JOIN ema e ON e.symbol = l.symbol AND e.date = l.date
WHERE v.accepted
