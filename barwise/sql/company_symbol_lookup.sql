-- Each log file's company token resolved to its symbol: primary listing first, then the smaller symbol.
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
stocks AS (SELECT DISTINCT stock FROM ident WHERE stock IS NOT NULL)
SELECT s.stock, m.symbol, coalesce(m.n_symbols, 0) AS n_symbols, m.symbol IS NOT NULL AS matched
FROM stocks s LEFT JOIN mapping m ON s.stock = m.company
