-- Every account's positions at the latest usable close, plus cash.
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
positions AS (
    SELECT account_id, symbol, CAST(sum(qty) AS DECIMAL(18,4)) AS qty, count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM holdings) h
    WHERE account_id IN (SELECT account_id FROM accounts)
    GROUP BY account_id, symbol
),
closes AS (
    SELECT symbol, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars
    ) WHERE rn <= 5 GROUP BY symbol
),
per_account AS (
    SELECT p.account_id, count(*) AS n_positions, count(*) FILTER (WHERE c.close IS NULL) AS n_unpriced,
           sum(CAST(p.qty AS DOUBLE) * c.close) AS positions_value
    FROM positions p LEFT JOIN closes c USING (symbol)
    WHERE p.qty <> 0 GROUP BY p.account_id
)
SELECT a.account_id, a.team, a.cash,
       coalesce(pa.n_positions, 0) AS n_positions, coalesce(pa.n_unpriced, 0) AS n_unpriced,
       coalesce(pa.positions_value, 0) AS positions_value,
       CAST(a.cash AS DOUBLE) + coalesce(pa.positions_value, 0) AS total_value
FROM accounts a LEFT JOIN per_account pa USING (account_id)
