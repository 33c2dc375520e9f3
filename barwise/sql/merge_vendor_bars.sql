-- One bar per symbol and day of either vendor: A's if sound, else B's if sound, else A's, else B's.
WITH a AS (
    SELECT symbol, TRY_CAST(date AS DATE) AS date,
        CASE WHEN NOT isfinite(open) THEN NULL ELSE open END AS open, CASE WHEN NOT isfinite(high) THEN NULL ELSE high END AS high,
        CASE WHEN NOT isfinite(low) THEN NULL ELSE low END AS low, CASE WHEN NOT isfinite(close) THEN NULL ELSE close END AS close,
        CASE WHEN NOT isfinite(volume) THEN NULL ELSE volume END AS volume
    FROM vendor_a_bars
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, TRY_CAST(date AS DATE)
        ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST, CASE WHEN isfinite(close) THEN close END DESC NULLS LAST
    ) = 1
), b AS (
    SELECT symbol, CAST(timezone('UTC', timestamp) AS DATE) AS date, open, high, low, close, volume
    FROM vendor_b_bars
    QUALIFY row_number() OVER (
        PARTITION BY symbol, CAST(timezone('UTC', timestamp) AS DATE)
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, trade_count DESC NULLS LAST, open DESC NULLS LAST
    ) = 1
), both_sides AS (
    SELECT *, 0 AS later, 'a' AS source FROM a UNION ALL SELECT *, 1, 'b' FROM b
), judged AS (
    SELECT *, COALESCE(open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low, FALSE) AS sound FROM both_sides
)
SELECT symbol, date, open, high, low, close, volume, source, sound
FROM judged
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY sound DESC, later) = 1
