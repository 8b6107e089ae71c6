SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value, count(*) AS n_versions
FROM resolved GROUP BY row_key, family, qualifier
