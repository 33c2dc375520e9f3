-- Wilder RSI(14): the first 14 changes seed the average gain and loss, then G = (13 G + gain) / 14.
WITH RECURSIVE landed AS (
    SELECT fetch_id, fetched_at, symbol,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d,
           CASE WHEN (NOT isfinite(open) AND NOT isinf(open)) THEN NULL ELSE open END AS open,
           CASE WHEN (NOT isfinite(high) AND NOT isinf(high)) THEN NULL ELSE high END AS high,
           CASE WHEN (NOT isfinite(low) AND NOT isinf(low)) THEN NULL ELSE low END AS low,
           CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN NULL ELSE close END AS close,
           CASE WHEN (NOT isfinite(volume) AND NOT isinf(volume)) THEN NULL ELSE volume END AS volume
    FROM vendor_a_bars
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, d
        ORDER BY fetched_at DESC, fetch_id DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM landed WHERE d IS NOT NULL
),
bars AS (
    SELECT symbol, d AS date, open, high, low, close, volume, fetch_id, fetched_at FROM ranked WHERE rn = 1
),
series AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
    FROM bars WHERE close IS NOT NULL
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
)
SELECT b.symbol, b.date, b.close, CASE WHEN w.g + w.l <> 0 THEN 100 * w.g / (w.g + w.l) END AS rsi
FROM bars b LEFT JOIN wilder w ON b.symbol = w.symbol AND b.date = w.date
