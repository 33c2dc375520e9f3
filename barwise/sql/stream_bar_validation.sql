-- Landed rows that fail validation, with the first failing reason; good rows are not returned.
WITH tagged AS (
    SELECT fetch_id, symbol, "date" AS raw_date,
           CASE
               WHEN NOT coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
               WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                    OR (NOT isfinite(open) AND NOT isinf(open)) OR (NOT isfinite(high) AND NOT isinf(high))
                    OR (NOT isfinite(low) AND NOT isinf(low)) OR (NOT isfinite(close) AND NOT isinf(close)) THEN 'missing_price'
               WHEN open = 0 OR high = 0 OR low = 0 OR close = 0 THEN 'zero_price'
               WHEN high < low THEN 'high_below_low'
           END AS reason
    FROM vendor_a_bars
)
SELECT * FROM tagged WHERE reason IS NOT NULL
