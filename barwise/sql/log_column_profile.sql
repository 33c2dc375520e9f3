-- Per log and numeric column: counts, missing, distinct values, quartiles, mean and deviation.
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
long AS (
    SELECT stock, model, team, column_name,
           CASE WHEN NOT isfinite(value) AND NOT isinf(value) THEN NULL ELSE value END AS value
    FROM dedup
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume, rsi, sma, ema, dema, change, prediction))
)
SELECT stock, model, team, column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       count(DISTINCT value) AS n_distinct, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max_value,
       avg(value) AS mean, stddev_samp(value) AS std
FROM long GROUP BY ALL
