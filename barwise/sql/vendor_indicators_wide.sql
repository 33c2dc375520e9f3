-- The vendor's indicators as one row per (symbol, day), latest delivery winning per indicator.
WITH v AS (
    SELECT symbol,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d,
           upper(trim(indicator)) AS ind, fetched_at, fetch_id, value
    FROM vendor_indicators
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, d, ind ORDER BY fetched_at DESC, fetch_id DESC, value DESC NULLS LAST) AS rn
    FROM v WHERE d IS NOT NULL AND ind IN ('RSI', 'SMA', 'EMA', 'DEMA')
)
SELECT symbol, d AS date,
       max(value) FILTER (WHERE ind = 'RSI') AS rsi,
       max(value) FILTER (WHERE ind = 'SMA') AS sma,
       max(value) FILTER (WHERE ind = 'EMA') AS ema,
       max(value) FILTER (WHERE ind = 'DEMA') AS dema
FROM ranked WHERE rn = 1
GROUP BY symbol, d
