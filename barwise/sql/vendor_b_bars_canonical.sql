-- Vendor B bars per (symbol, UTC date): larger close, then volume, then trade_count (nulls lowest).
WITH b AS (
    SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS d FROM vendor_b_bars
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, d
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, trade_count DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, vwap DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY symbol, d) AS copies
    FROM b
)
SELECT symbol, d AS date, open, high, low, close, volume, trade_count, vwap, copies
FROM ranked WHERE rn = 1
