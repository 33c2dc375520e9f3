-- Each logged prediction paired with the close of the log's next logged date.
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
pairs AS (
    SELECT stock, model, team, d AS date, close AS target,
           lag(d) OVER w AS prev_date, lag(prediction) OVER w AS prediction, lag(close) OVER w AS prev_close
    FROM dedup
    WINDOW w AS (PARTITION BY stock, model, team ORDER BY d)
),
scored AS (
    SELECT *, prediction - target AS e FROM pairs WHERE prev_date IS NOT NULL AND prediction IS NOT NULL
)
SELECT stock, model, team, date, target, prev_date, prediction, CAST(date - prev_date AS INTEGER) AS gap_days
FROM pairs WHERE prev_date IS NOT NULL
