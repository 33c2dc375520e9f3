-- Vendor A rows dated on or before the newest date their symbol received in strictly earlier deliveries.
WITH landed AS (
    SELECT fetch_id, fetched_at, symbol,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d,
           CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close
    FROM vendor_a_bars
),
valid AS (SELECT * FROM landed WHERE d IS NOT NULL),
deliveries AS (SELECT symbol, fetched_at, max(d) AS d_max FROM valid GROUP BY symbol, fetched_at),
seen AS (
    SELECT symbol, fetched_at,
           max(d_max) OVER (PARTITION BY symbol ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM deliveries
)
SELECT v.fetch_id, v.fetched_at, v.symbol, v.d AS date, v.close, s.newest_seen
FROM valid v JOIN seen s USING (symbol, fetched_at)
WHERE s.newest_seen IS NOT NULL AND v.d <= s.newest_seen
