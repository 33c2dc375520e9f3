-- Net position per account and symbol of existing accounts; identical snapshot rows count once.
WITH positions AS (
    SELECT account_id, symbol, CAST(sum(qty) AS DECIMAL(18,4)) AS qty, count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM holdings) h
    WHERE account_id IN (SELECT account_id FROM accounts)
    GROUP BY account_id, symbol
)
SELECT account_id, symbol, qty, qty > 0 AS held, n_rows FROM positions
