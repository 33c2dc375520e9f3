-- Per symbol, labelled rows by date: the first 70% train, the next 15% validation, the rest test.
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
),
filled AS (
    SELECT b.symbol, b.date,
           coalesce(b.open, 0) AS open, coalesce(b.high, 0) AS high, coalesce(b.low, 0) AS low,
           coalesce(b.close, 0) AS close, coalesce(b.volume, 0) AS volume,
           coalesce(w.rsi, 0) AS rsi, coalesce(w.sma, 0) AS sma, coalesce(w.ema, 0) AS ema, coalesce(w.dema, 0) AS dema
    FROM bars b LEFT JOIN wide w USING (symbol, date)
),
labelled AS (
    SELECT *, close - open AS change,
           CASE WHEN close - open > 0 THEN 'up' ELSE 'down' END AS direction,
           CASE WHEN close - open > 0 THEN 'buy' ELSE 'sell' END AS advice,
           lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close,
           max(date) OVER (PARTITION BY symbol) AS newest
    FROM filled
),
verdict AS (
    SELECT symbol,
           (open BETWEEN 1 AND 5000) AND (high BETWEEN 1 AND 5000) AND (low BETWEEN 1 AND 5000)
           AND (close BETWEEN 1 AND 5000) AND open <> 0 AND high <> 0 AND low <> 0 AND close <> 0 AS accepted
    FROM labelled WHERE date = newest
),
features AS (
    SELECT l.symbol, l.date, l.open, l.high, l.low, l.close, l.volume, l.rsi, l.sma, l.ema, l.dema,
           l.change, l.direction, l.advice, l.next_close
    FROM labelled l JOIN verdict v USING (symbol) WHERE v.accepted
),
split AS (
    SELECT *,
           CASE WHEN 100 * row_number() OVER w <= 70 * count(*) OVER p THEN 'train'
                WHEN 100 * row_number() OVER w <= 85 * count(*) OVER p THEN 'validation'
                ELSE 'test' END AS split
    FROM features WHERE next_close IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date), p AS (PARTITION BY symbol)
)
SELECT symbol, date, split FROM split
