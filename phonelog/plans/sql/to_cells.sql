SELECT tel AS row_key, 'f' AS family, 'q' AS qualifier, ts, ts_millis, line AS value FROM accepted
