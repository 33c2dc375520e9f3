-- Bars delivered in more than one version, with the first and last delivered close and volume.
WITH landed AS (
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
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, d ORDER BY fetched_at, fetch_id, close DESC NULLS LAST, volume) AS first_rn,
           row_number() OVER (PARTITION BY symbol, d ORDER BY fetched_at DESC, fetch_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST) AS last_rn
    FROM landed WHERE d IS NOT NULL
),
per_bar AS (
    SELECT symbol, d, count(DISTINCT fetch_id) AS n_deliveries,
           count(DISTINCT (open, high, low, close, volume)) AS n_versions,
           any_value(close) FILTER (WHERE first_rn = 1) AS first_close,
           any_value(close) FILTER (WHERE last_rn = 1) AS last_close,
           any_value(volume) FILTER (WHERE first_rn = 1) AS first_volume,
           any_value(volume) FILTER (WHERE last_rn = 1) AS last_volume
    FROM ordered GROUP BY symbol, d
)
SELECT symbol, d AS date, n_deliveries, n_versions, first_close, last_close, first_volume, last_volume,
       last_close - first_close AS close_change
FROM per_bar WHERE n_versions > 1
