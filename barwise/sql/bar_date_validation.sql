-- Per symbol: rows, and rows whose date is not exactly a valid yyyy-MM-dd calendar date.
SELECT symbol,
       count(*) AS n_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false)) AS n_invalid_dates,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND try_strptime("date", '%Y-%m-%d') IS NOT NULL, false)) = 0 AS all_valid
FROM vendor_a_bars
GROUP BY symbol
