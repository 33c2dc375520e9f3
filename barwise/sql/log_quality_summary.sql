-- Missing, distinct and most frequent values of every log's columns, and its duplicate rows.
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
cells AS (
    SELECT stock, model, team, 'open' AS column_name, CASE WHEN NOT isnan(open) THEN open END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'high' AS column_name, CASE WHEN NOT isnan(high) THEN high END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'low' AS column_name, CASE WHEN NOT isnan(low) THEN low END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'close' AS column_name, CASE WHEN NOT isnan(close) THEN close END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'volume' AS column_name, CASE WHEN NOT isnan(volume) THEN volume END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'rsi' AS column_name, CASE WHEN NOT isnan(rsi) THEN rsi END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'sma' AS column_name, CASE WHEN NOT isnan(sma) THEN sma END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'ema' AS column_name, CASE WHEN NOT isnan(ema) THEN ema END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'dema' AS column_name, CASE WHEN NOT isnan(dema) THEN dema END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'change' AS column_name, CASE WHEN NOT isnan(change) THEN change END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'prediction' AS column_name, CASE WHEN NOT isnan(prediction) THEN prediction END AS number, NULL::VARCHAR AS label FROM ident
    UNION ALL SELECT stock, model, team, 'direction', NULL, direction FROM ident
    UNION ALL SELECT stock, model, team, 'advice', NULL, advice FROM ident
    UNION ALL SELECT stock, model, team, 'signal', NULL, signal FROM ident
),
counts AS (
    SELECT *, count(*) AS n, number IS NOT NULL OR label IS NOT NULL AS there FROM cells GROUP BY ALL
),
summary AS (
    SELECT stock, model, team, column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (NOT there), 0)::BIGINT AS n_missing,
           count(*) FILTER (there) AS n_distinct
    FROM counts GROUP BY ALL
),
modes AS (
    SELECT * FROM counts WHERE there
    QUALIFY row_number() OVER (PARTITION BY stock, model, team, column_name ORDER BY n DESC, number, label) = 1
),
repeats AS (
    SELECT stock, model, team, (sum(n) - count(*))::BIGINT AS duplicate_rows
    FROM (SELECT * EXCLUDE (source_file, run_ts, d), count(*) AS n FROM ident GROUP BY ALL) GROUP BY ALL
)
SELECT s.*, m.number AS mode_number, m.label AS mode_label, coalesce(m.n, 0) AS mode_count, r.duplicate_rows
FROM summary s
LEFT JOIN modes m ON s.stock IS NOT DISTINCT FROM m.stock AND s.model IS NOT DISTINCT FROM m.model
    AND s.team IS NOT DISTINCT FROM m.team AND s.column_name = m.column_name
JOIN repeats r ON s.stock IS NOT DISTINCT FROM r.stock AND s.model IS NOT DISTINCT FROM r.model
    AND s.team IS NOT DISTINCT FROM r.team
