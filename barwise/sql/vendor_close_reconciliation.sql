-- Days where vendor A's close differs from vendor B's by more than 0.1% of vendor B's.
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
b AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, d
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, trade_count DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, vwap DESC NULLS LAST) AS rn
    FROM (SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS d FROM vendor_b_bars)
),
pairs AS (
    SELECT a.symbol, a.date, a.close AS close_a, b.close AS close_b,
           CASE WHEN b.close <> 0 THEN abs(a.close - b.close) / abs(b.close) END AS rel_diff
    FROM bars a JOIN b ON a.symbol = b.symbol AND a.date = b.d AND b.rn = 1
    WHERE a.close IS NOT NULL AND b.close IS NOT NULL
)
SELECT * FROM pairs WHERE rel_diff > 0.001 OR rel_diff IS NULL
