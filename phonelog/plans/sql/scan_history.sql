SELECT row_key, family, qualifier, ts, ts_millis, value, load_id FROM resolved
