-- Range and zero checks of each symbol's newest bar, missing prices counted as 0.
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
newest AS (
    SELECT symbol, date AS newest_date,
           coalesce(open, 0) AS o, coalesce(high, 0) AS h, coalesce(low, 0) AS l, coalesce(close, 0) AS c
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars) WHERE rn = 1
),
gate AS (
    SELECT symbol, newest_date,
           (o BETWEEN 1 AND 5000) AND (h BETWEEN 1 AND 5000) AND (l BETWEEN 1 AND 5000) AND (c BETWEEN 1 AND 5000) AS range_ok,
           CASE WHEN o = 0 THEN 'open' WHEN h = 0 THEN 'high' WHEN l = 0 THEN 'low' WHEN c = 0 THEN 'close' END AS first_zero
    FROM newest
)
SELECT symbol, newest_date, range_ok, first_zero, first_zero IS NULL AS nonzero_ok,
       range_ok AND first_zero IS NULL AS accepted
FROM gate
