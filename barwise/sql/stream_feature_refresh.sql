-- Accepted vendor A bars (later than every date received strictly earlier) with indicators over accepted bars only.
WITH RECURSIVE landed AS (
    SELECT fetch_id, fetched_at, symbol,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d,
           CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
           CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
           CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
           CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
           CASE WHEN NOT isfinite(volume) AND NOT isinf(volume) THEN NULL ELSE volume END AS volume
    FROM vendor_a_bars
),
valid AS (SELECT * FROM landed WHERE d IS NOT NULL),
deliveries AS (SELECT symbol, fetched_at, max(d) AS d_max FROM valid GROUP BY symbol, fetched_at),
seen AS (
    SELECT symbol, fetched_at,
           max(d_max) OVER (PARTITION BY symbol ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM deliveries
),
fresh AS (
    SELECT v.* FROM valid v JOIN seen s USING (symbol, fetched_at)
    WHERE s.newest_seen IS NULL OR v.d > s.newest_seen
),
bars AS (
    SELECT symbol, d AS date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, d
            ORDER BY fetch_id DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                     low DESC NULLS LAST, volume DESC NULLS LAST, fetched_at DESC) AS rn
        FROM fresh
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
moves AS (
    SELECT *, greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
seeded AS (
    SELECT *, avg(gain) OVER w AS g0, avg(loss) OVER w AS l0
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
wilder(symbol, rn, date, g, l) AS (
    SELECT symbol, rn, date, g0, l0 FROM seeded WHERE rn = 15
    UNION ALL
    SELECT s.symbol, s.rn, s.date, (13 * w.g + s.gain) / 14, (13 * w.l + s.loss) / 14
    FROM wilder w JOIN seeded s ON s.symbol = w.symbol AND s.rn = w.rn + 1
),
smas AS (
    SELECT *, CASE WHEN count(close) OVER w = 10 THEN avg(close) OVER w END AS sma,
           coalesce(close, 0) - coalesce(open, 0) AS change
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, b.sma, e.e1 AS ema, 2 * e.e1 - e.e2 AS dema,
       CASE WHEN w.g + w.l <> 0 THEN 100 * w.g / (w.g + w.l) END AS rsi, b.change,
       CASE WHEN b.change > 0 THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN b.change > 0 THEN 'buy' ELSE 'sell' END AS advice
FROM smas b
LEFT JOIN ema e ON e.symbol = b.symbol AND e.date = b.date
LEFT JOIN wilder w ON w.symbol = b.symbol AND w.date = b.date
