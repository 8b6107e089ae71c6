SELECT row_key, family, qualifier, ts, ts_millis, value FROM resolved
