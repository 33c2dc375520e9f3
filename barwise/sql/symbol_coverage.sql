-- History span, bar and delivery counts per symbol in the symbol dimension or the bars.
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
stats AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
           count(*) FILTER (WHERE close IS NULL) AS n_null_close
    FROM bars GROUP BY symbol
),
fetches AS (SELECT symbol, count(DISTINCT fetch_id) AS n_fetches FROM vendor_a_bars GROUP BY symbol),
syms AS (SELECT symbol FROM tickers UNION SELECT symbol FROM stats)
SELECT s.symbol, t.company, t.symbol IS NOT NULL AS in_tickers, st.first_date, st.last_date,
       coalesce(st.n_bars, 0) AS n_bars, coalesce(f.n_fetches, 0) AS n_fetches,
       coalesce(st.n_null_close, 0) AS n_null_close
FROM syms s
LEFT JOIN tickers t ON t.symbol = s.symbol
LEFT JOIN stats st ON st.symbol = s.symbol
LEFT JOIN fetches f ON f.symbol = s.symbol
