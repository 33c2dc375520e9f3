-- Current bars left-joined with the vendor's indicators of the same day.
WITH landed AS (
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
v AS (
    SELECT symbol,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d,
           upper(trim(indicator)) AS ind, fetched_at, fetch_id, value
    FROM vendor_indicators
),
vr AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, d, ind ORDER BY fetched_at DESC, fetch_id DESC, value DESC NULLS LAST) AS rn
    FROM v WHERE d IS NOT NULL AND ind IN ('RSI', 'SMA', 'EMA', 'DEMA')
),
wide AS (
    SELECT symbol, d AS date,
           max(value) FILTER (WHERE ind = 'RSI') AS rsi, max(value) FILTER (WHERE ind = 'SMA') AS sma,
           max(value) FILTER (WHERE ind = 'EMA') AS ema, max(value) FILTER (WHERE ind = 'DEMA') AS dema
    FROM vr WHERE rn = 1 GROUP BY symbol, d
)
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, w.rsi, w.sma, w.ema, w.dema
FROM bars b LEFT JOIN wide w USING (symbol, date)
