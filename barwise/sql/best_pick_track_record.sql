-- Per team and day, the stock with the largest forecast gain and the return it then made.
WITH tokens AS (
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
days AS (
    SELECT * FROM ident WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock, model, team, d
                               ORDER BY run_ts DESC NULLS LAST, prediction DESC NULLS LAST,
                                        signal DESC NULLS LAST, close DESC NULLS LAST) = 1
),
pairs AS (
    SELECT stock, model, team, d AS sold_on, close AS target, lag(d) OVER w AS date, lag(prediction) OVER w AS prediction,
           lag(close) OVER w AS base
    FROM days WINDOW w AS (PARTITION BY stock, model, team ORDER BY d)
),
gains AS (
    SELECT *, (prediction - base) / base AS expected_ret, (target - base) / base AS actual_ret
    FROM pairs WHERE team IS NOT NULL AND prediction IS NOT NULL AND base <> 0
)
SELECT team, date, stock, model, expected_ret, actual_ret, sold_on FROM gains WHERE expected_ret >= 0.005
QUALIFY row_number() OVER (PARTITION BY team, date ORDER BY expected_ret DESC, stock, model) = 1
