-- Listing periods cut into consecutive ranges of at most 1,001 days; the last ends on the period's end.
WITH p AS (
    SELECT symbol, listed_on AS s,
           coalesce((delisted_on - INTERVAL 1 DAY)::DATE, DATE '2026-12-31') AS e
    FROM tickers
),
k AS (
    SELECT symbol, s, e, unnest(range(0, datediff('day', s, e) // 1001 + 1)) AS k
    FROM p WHERE e >= s
)
SELECT symbol,
       (s + CAST(k * 1001 AS INTEGER)) AS chunk_start,
       least(s + CAST(k * 1001 + 1000 AS INTEGER), e) AS chunk_end,
       CAST(k + 1 AS INTEGER) AS chunk_no
FROM k
