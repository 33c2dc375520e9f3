-- Per team: largest gain and most negative loss, ties to the smaller symbol.
WITH tokens AS (
    SELECT *, string_split(regexp_replace(source_file, '\.csv$', ''), '_') AS tok FROM prediction_log
),
named AS (
    SELECT *, tok[2] AS stock, tok[3:] AS rest,
           len(tok[3:]) >= 2 AND coalesce(regexp_full_match(tok[-1], '[A-Za-z]+'), false) AS has_team
    FROM tokens
),
ident AS (
    SELECT * EXCLUDE (tok, rest, has_team),
           CASE WHEN has_team THEN array_to_string(rest[1:len(rest) - 1], '_')
                WHEN len(rest) > 0 THEN array_to_string(rest, '_') END AS model,
           CASE WHEN has_team THEN lower(rest[-1]) END AS team,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d
    FROM named
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *,
               row_number() OVER (PARTITION BY stock, model, team, d
                                  ORDER BY run_ts DESC NULLS LAST, prediction DESC NULLS LAST,
                                           signal DESC NULLS LAST, close DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY stock, model, team, d) AS copies
        FROM ident WHERE d IS NOT NULL
    ) WHERE rn = 1
),
mapping AS (
    SELECT company, arg_min(symbol, (NOT primary_listing, symbol)) AS symbol, count(*) AS n_symbols
    FROM tickers GROUP BY company
),
landed AS (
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
latest AS (
    SELECT team, symbol, prediction FROM (
        SELECT d.team, m.symbol, d.prediction,
               row_number() OVER (PARTITION BY d.team, m.symbol ORDER BY d.d DESC, d.run_ts DESC NULLS LAST, d.model DESC) AS rn
        FROM dedup d JOIN mapping m ON d.stock = m.company
        WHERE d.team IS NOT NULL AND d.prediction IS NOT NULL
    ) WHERE rn = 1
),
closes AS (
    SELECT symbol, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM bars
    ) WHERE rn <= 5 GROUP BY symbol
),
signals AS (
    SELECT l.team, l.symbol, l.prediction, c.close,
           CASE WHEN c.close <> 0 THEN (l.prediction - c.close) / c.close END AS ret
    FROM latest l JOIN closes c USING (symbol) WHERE c.close IS NOT NULL
),
classed AS (
    SELECT *, CASE WHEN ret IS NULL THEN NULL WHEN ret >= 0.005 THEN 'gain' WHEN ret < -0.005 THEN 'loss' ELSE 'neutral' END AS signal_class
    FROM signals
)
SELECT team,
       arg_min(symbol, (-ret, symbol)) FILTER (WHERE signal_class = 'gain') AS best_symbol,
       max(ret) FILTER (WHERE signal_class = 'gain') AS best_ret,
       arg_min(symbol, (ret, symbol)) FILTER (WHERE signal_class = 'loss') AS worst_symbol,
       min(ret) FILTER (WHERE signal_class = 'loss') AS worst_ret
FROM classed GROUP BY team
