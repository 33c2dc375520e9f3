-- How often the signals of own and exchanged logs matched the direction of the next logged close.
WITH line_tokens AS (
    SELECT *, string_split(regexp_replace(source_file, '\.csv$', ''), '_') AS tok FROM log_files
),
line_named AS (
    SELECT * EXCLUDE (tok), tok[2] AS stock, tok[3:] AS rest,
           len(tok[3:]) >= 2 AND coalesce(regexp_full_match(tok[-1], '[A-Za-z]+'), false) AS has_team
    FROM line_tokens
),
line_ident AS (
    SELECT * EXCLUDE (rest, has_team),
           CASE WHEN has_team THEN array_to_string(rest[1:len(rest) - 1], '_')
                WHEN len(rest) > 0 THEN array_to_string(rest, '_') END AS model,
           CASE WHEN has_team THEN lower(rest[-1]) END AS team,
           CASE WHEN regexp_full_match("Datum", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("Datum", '%Y-%m-%d')::DATE END AS d
    FROM line_named
),
answers AS (
    SELECT stock, model, team, d AS date, CASE WHEN regexp_full_match(trim(Schluss), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN trim(Schluss)::DOUBLE END AS close,
           CASE WHEN regexp_full_match(trim(Schluss_predictions), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN trim(Schluss_predictions)::DOUBLE END AS prediction,
           CASE lower(trim(Schluss_predictions)) WHEN 'buy' THEN 'buy' WHEN 'kaufen' THEN 'buy' WHEN 'sell' THEN 'sell' WHEN 'verkaufen' THEN 'sell'
                WHEN 'hold' THEN 'hold' WHEN 'halten' THEN 'hold' END AS signal
    FROM line_ident
),
imported AS (
    SELECT *, count(*) OVER (PARTITION BY stock, model, team, date) AS copies FROM answers
    WHERE date IS NOT NULL AND close IS NOT NULL AND (prediction IS NOT NULL OR signal IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY stock, model, team, date
                               ORDER BY prediction DESC NULLS LAST, signal DESC NULLS LAST, close DESC) = 1
),
tokens AS (
    SELECT *, string_split(regexp_replace(source_file, '\.csv$', ''), '_') AS tok FROM prediction_log
),
named AS (
    SELECT * EXCLUDE (tok), tok[2] AS stock, tok[3:] AS rest,
           len(tok[3:]) >= 2 AND coalesce(regexp_full_match(tok[-1], '[A-Za-z]+'), false) AS has_team
    FROM tokens
),
ident AS (
    SELECT * EXCLUDE (rest, has_team),
           CASE WHEN has_team THEN array_to_string(rest[1:len(rest) - 1], '_')
                WHEN len(rest) > 0 THEN array_to_string(rest, '_') END AS model,
           CASE WHEN has_team THEN lower(rest[-1]) END AS team,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime("date", '%Y-%m-%d')::DATE END AS d
    FROM named
),
log AS (
    SELECT stock, model, team, d AS date, run_ts, close, CASE lower(trim(signal)) WHEN 'buy' THEN 'buy' WHEN 'kaufen' THEN 'buy' WHEN 'sell' THEN 'sell' WHEN 'verkaufen' THEN 'sell'
                WHEN 'hold' THEN 'hold' WHEN 'halten' THEN 'hold' END AS signal
    FROM ident WHERE d IS NOT NULL
    UNION ALL
    SELECT stock, model, team, date, NULL, close, signal FROM imported
),
days AS (
    SELECT * FROM log
    QUALIFY row_number() OVER (PARTITION BY stock, model, team, date
                               ORDER BY run_ts DESC NULLS LAST, signal DESC NULLS LAST, close DESC) = 1
),
pairs AS (
    SELECT *, lead(close) OVER (PARTITION BY stock, model, team ORDER BY date) AS next FROM days
),
judged AS (
    SELECT *, CASE signal WHEN 'buy' THEN next > close WHEN 'sell' THEN next <= close
                          ELSE close <> 0 AND (next - close) / close >= -0.005 AND (next - close) / close < 0.005 END AS ok
    FROM pairs WHERE signal IS NOT NULL AND next IS NOT NULL
)
SELECT stock, model, team, count(*) AS n_pairs, count(*) FILTER (ok) AS n_right, count(*) FILTER (ok) / count(*) AS hit_rate,
       count(*) FILTER (signal = 'buy') AS buy_pairs, count(*) FILTER (signal = 'buy' AND ok) AS buy_right,
       count(*) FILTER (signal = 'sell') AS sell_pairs, count(*) FILTER (signal = 'sell' AND ok) AS sell_right,
       count(*) FILTER (signal = 'hold') AS hold_pairs, count(*) FILTER (signal = 'hold' AND ok) AS hold_right
FROM judged GROUP BY stock, model, team
