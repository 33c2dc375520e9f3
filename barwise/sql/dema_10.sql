-- Double EMA (span 10): twice the EMA minus the EMA of the EMA.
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
ema(symbol, rn, date, e1, e2) AS (
    SELECT symbol, rn, date, close, close FROM series WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn, s.date,
           (1 - 2.0::DOUBLE / 11) * e.e1 + (2.0::DOUBLE / 11) * s.close,
           (1 - 2.0::DOUBLE / 11) * e.e2 + (2.0::DOUBLE / 11) * ((1 - 2.0::DOUBLE / 11) * e.e1 + (2.0::DOUBLE / 11) * s.close)
    FROM ema e JOIN series s ON s.symbol = e.symbol AND s.rn = e.rn + 1
)
SELECT b.symbol, b.date, b.close, 2 * e.e1 - e.e2 AS dema
FROM bars b LEFT JOIN ema e ON b.symbol = e.symbol AND b.date = e.date
