-- Every row of the logs whose file name contains 'blue' in any case.
SELECT source_file,
       CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime("date", '%Y-%m-%d')::DATE END AS date,
       run_ts, close, prediction, signal
FROM prediction_log WHERE contains(lower(source_file), 'blue')
