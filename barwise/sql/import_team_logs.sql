-- One row per exchanged log and date, from the lines with a valid date, close and answer.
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
)
SELECT stock, model, team, date, close, prediction, signal, copies FROM imported
