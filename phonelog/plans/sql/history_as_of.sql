SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM resolved WHERE ts < TIMESTAMP '2025-04-01 00:00:00' GROUP BY row_key, family, qualifier
